WITH unmatched AS (
    SELECT 'plate_instrument' AS link, instrument_id AS key_text, src_row
    FROM wells ANTI JOIN instrument_master USING (instrument_id)
    UNION ALL
    SELECT 'plate_assay', test_type_id::VARCHAR, src_row
    FROM wells ANTI JOIN test_type USING (test_type_id)
    UNION ALL
    SELECT 'plate_code', error_type_id, src_row
    FROM wells ANTI JOIN error_type USING (error_type_id)
    UNION ALL
    SELECT 'sample_instrument', instrument_text, src_row
    FROM samples ANTI JOIN first_by_number USING (instrument_id)
    UNION ALL
    SELECT 'sample_assay', test_type_id::VARCHAR, src_row
    FROM samples ANTI JOIN test_type USING (test_type_id)
    UNION ALL
    SELECT 'sample_code', error_code, src_row
    FROM sample_codes ANTI JOIN first_sample_codes ON error_type_id = error_code
    UNION ALL
    SELECT 'instrument_site', supplier_site_id::VARCHAR, src_row
    FROM instrument_master ANTI JOIN site USING (supplier_site_id)
)
SELECT link, key_text, count(*) AS row_count, min(src_row) AS first_src_row
FROM unmatched
WHERE key_text IS NOT NULL
GROUP BY ALL
