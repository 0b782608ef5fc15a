-- The terms that the SQL definitions of the jobs have in common.
WITH wells AS (
    SELECT *,
        regexp_replace(test_record_id, '\|\p{Nd}+$', '') AS plate,
        nullif(regexp_extract(test_record_id, '\|(\p{Nd}+)$', 1), '') AS well_number,
        nullif(regexp_extract(test_record_id, '\|([0-9]{1,3})$', 1), '')::INTEGER AS well_position,
        coalesce(error_count > 0, false) AS fails,
        date_trunc('month', test_date)::DATE AS month_start,
        strftime(test_date, '%m-%Y') AS test_month_year
    FROM test_activity_plate
), samples AS (
    SELECT *,
        -- Adding zero turns a negative zero into the ordinary one.
        regexp_replace((instrument_id + 0)::VARCHAR, '\.0$', '') AS instrument_text,
        string_split(error_code_list, ',') AS items,
        error_code_list IS NOT NULL AS fails,
        date_trunc('month', test_date)::DATE AS month_start,
        strftime(test_date, '%b %Y') AS test_month_year
    FROM test_activity_sample
), all_slots AS (
    SELECT *, chr((96 + slot)::INTEGER) AS name, items[slot] AS error_code
    FROM (SELECT *, unnest(range(1, 10)) AS slot FROM samples)
), used_slots AS (
    SELECT *, row_number() OVER (PARTITION BY src_row, error_code ORDER BY slot) > 1 AS is_repeat
    FROM all_slots
    WHERE slot = 1 OR error_code IS NOT NULL
), sample_codes AS (
    SELECT *, unnest(list_distinct(items[1:9])) AS error_code FROM samples
), register AS (
    SELECT *,
        CASE WHEN regexp_full_match(instrument_id, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN instrument_id::DOUBLE
        END AS instrument_number,
        replace(upper(instrument_model), '®', '') AS model
    FROM instrument_master
), first_by_text AS (
    SELECT instrument_id, model AS instrument_model, supplier_site_id
    FROM register
    QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY src_row) = 1
), first_by_number AS (
    SELECT instrument_number AS instrument_id, model AS instrument_model, supplier_site_id
    FROM register
    QUALIFY row_number() OVER (PARTITION BY instrument_number ORDER BY src_row) = 1
), first_sites AS (
    SELECT supplier_site_id, supplier_site_name
    FROM site
    QUALIFY row_number() OVER (PARTITION BY supplier_site_id ORDER BY src_row) = 1
), first_codes AS (
    SELECT error_type_id, error_type_name, error_type_description
    FROM error_type
    QUALIFY row_number() OVER (PARTITION BY error_type_id ORDER BY src_row) = 1
), first_sample_codes AS (
    SELECT error_type_id, error_type_description
    FROM error_type
    WHERE supplier_id = 1000
    QUALIFY row_number() OVER (PARTITION BY error_type_id ORDER BY src_row) = 1
), matched_wells AS (
    SELECT w.*, r.model AS instrument_model, r.supplier_site_id, s.supplier_site_name
    FROM wells w
    LEFT JOIN register r ON r.instrument_id IS NOT DISTINCT FROM w.instrument_id
    LEFT JOIN site s ON s.supplier_site_id IS NOT DISTINCT FROM r.supplier_site_id
), details_report AS (
    SELECT instrument_id, instrument_model, supplier_site_id, supplier_site_name, country_code,
        well_number, w.test_type_id, test_type_psm, w.error_type_id, error_type_name,
        error_type_description, error_count, strftime(test_date, '%Y-%m-%d') AS test_date,
        is_patient_test, is_control_test, patient_test_error_flag, control_test_error_flag,
        excluded_tests, test_month_year
    FROM matched_wells w
    LEFT JOIN test_type t ON t.test_type_id IS NOT DISTINCT FROM w.test_type_id
    LEFT JOIN error_type e ON e.error_type_id IS NOT DISTINCT FROM w.error_type_id
    WHERE w.error_type_id IS NOT NULL AND test_type_psm IN ('EID', 'EID/VL', 'VL')
), first_wells AS (
    SELECT *,
        count(*) OVER (PARTITION BY plate) AS plate_wells,
        count(*) FILTER (fails) OVER (PARTITION BY plate) AS plate_failed
    FROM wells
    QUALIFY row_number() OVER (PARTITION BY plate ORDER BY src_row) = 1
), rates_report AS (
    SELECT a.*, plates, plates_affected * 100 / plates AS percentage
    FROM (
        SELECT test_month_year, error_type_id, instrument_model, supplier_site_name, country_code,
            count(DISTINCT [plate]) AS plates_affected
        FROM matched_wells
        WHERE fails
        GROUP BY ALL
    ) a
    LEFT JOIN (SELECT test_month_year, count(*) AS plates FROM first_wells GROUP BY ALL) m
        ON m.test_month_year IS NOT DISTINCT FROM a.test_month_year
), family_tests AS (
    SELECT s.src_row, s.instrument_id, r.src_row AS register_row, r.model AS instrument_model,
        r.supplier_site_id, n.supplier_site_name,
        'INTERNAL-' || row_number() OVER (ORDER BY s.src_row, r.src_row) AS internal_id
    FROM samples s
    JOIN register r ON r.instrument_number IS NOT DISTINCT FROM s.instrument_id
    LEFT JOIN first_sites n ON n.supplier_site_id IS NOT DISTINCT FROM r.supplier_site_id
    WHERE contains(r.instrument_model, '00')
), described_slots AS (
    SELECT s.*, error_type_description AS listed_description,
        if(
            error_code = '6282.36',
            'Pipetted volume was not sufficient. Sample was not transferred',
            error_type_description
        ) AS error_type_description
    FROM used_slots s
    LEFT JOIN first_sample_codes ON error_type_id IS NOT DISTINCT FROM error_code
    WHERE NOT is_repeat
), sample_report AS (
    SELECT internal_id, name, error_code AS error_code_list, error_type_description,
        t.instrument_id, instrument_model, supplier_site_id, supplier_site_name, country_code,
        test_type_id, test_date, is_patient_test, is_control_test, patient_test_error_flag,
        control_test_error_flag, excluded_test, test_month_year
    FROM family_tests t
    JOIN described_slots USING (src_row)
), pooled AS (
    SELECT 'plate' AS feed, instrument_id, supplier_site_id, country_code, month_start, fails,
        test_type_id, is_patient_test, is_control_test, patient_test_error_flag,
        control_test_error_flag, excluded_tests AS is_excluded
    FROM wells
    LEFT JOIN first_by_text USING (instrument_id)
    UNION ALL
    SELECT 'sample', instrument_text, supplier_site_id, country_code, month_start, fails,
        test_type_id, is_patient_test, is_control_test, patient_test_error_flag,
        control_test_error_flag, excluded_test
    FROM samples
    LEFT JOIN first_by_number USING (instrument_id)
), staged AS (
    SELECT *,
        CASE WHEN regexp_full_match(test_date, ' *\d{4}(-\d\d?-\d\d?|/\d\d?/\d\d?|\d{4}) *')
            THEN try_strptime(trim(test_date), ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d'])::DATE
        END AS parsed_date
    FROM staged_wells
), winners AS (
    SELECT * EXCLUDE (parsed_date) REPLACE (parsed_date AS test_date),
        count(DISTINCT stage_id) OVER (PARTITION BY test_record_id) AS versions
    FROM staged
    WHERE test_record_id IS NOT NULL AND parsed_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY test_record_id ORDER BY loaded_at DESC, stage_id DESC
    ) = 1
), merged_wells AS (
    SELECT src_row, stage_id, if(src_row IS NULL, 'inserted', 'updated') AS merge_action,
        winners.* EXCLUDE (stage_id, loaded_at, versions)
    FROM winners
    LEFT JOIN (SELECT test_record_id, min(src_row) AS src_row FROM test_activity_plate GROUP BY ALL)
        USING (test_record_id)
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action
    FROM test_activity_plate
    ANTI JOIN winners USING (test_record_id)
), merged_rates AS (
    WITH merged AS (
        SELECT *,
            regexp_replace(test_record_id, '\|\p{Nd}+$', '') AS plate,
            strftime(test_date, '%m-%Y') AS test_month_year
        FROM merged_wells
    ), first_rows AS (
        SELECT * FROM merged
        QUALIFY row_number() OVER (PARTITION BY plate ORDER BY src_row NULLS LAST, stage_id) = 1
    )
    SELECT a.*, plates, plates_affected * 100 / plates AS percentage
    FROM (
        SELECT test_month_year, error_type_id, model AS instrument_model, supplier_site_name,
            country_code, count(DISTINCT [plate]) AS plates_affected
        FROM merged w
        LEFT JOIN register r ON r.instrument_id IS NOT DISTINCT FROM w.instrument_id
        LEFT JOIN site s ON s.supplier_site_id IS NOT DISTINCT FROM r.supplier_site_id
        WHERE error_count > 0
        GROUP BY ALL
    ) a
    LEFT JOIN (SELECT test_month_year, count(*) AS plates FROM first_rows GROUP BY ALL) m
        ON m.test_month_year IS NOT DISTINCT FROM a.test_month_year
)
