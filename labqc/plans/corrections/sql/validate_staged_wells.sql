SELECT stage_id, count(*) AS deliveries,
    regexp_replace(test_record_id, '\|\p{Nd}+$', '') AS plate,
    nullif(regexp_extract(test_record_id, '\|(\p{Nd}+)$', 1), '') AS well_number,
    parsed_date AS test_date,
    strftime(parsed_date, '%m-%Y') AS test_month_year,
    CASE
        WHEN test_record_id IS NULL THEN 'no_record_id'
        WHEN coalesce(trim(staged.test_date, ' '), '') IN ('', 'NA') THEN 'no_date'
        WHEN parsed_date IS NULL THEN 'bad_date'
        ELSE 'ok'
    END AS status
FROM staged
GROUP BY ALL
