WITH ids AS (
    SELECT instrument_id, month_start, fails,
        first(fails) OVER (PARTITION BY test_record_id ORDER BY test_date DESC, src_row DESC)
            AS fails_at_last
    FROM wells
    WHERE test_record_id IS NOT NULL AND test_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY test_record_id ORDER BY test_date, src_row DESC) = 1
)
SELECT supplier_site_id, month_start, count(*) AS record_ids,
    count(*) FILTER (fails) AS failed_at_first,
    count(*) FILTER (fails AND NOT fails_at_last) AS recovered,
    count(*) FILTER (fails_at_last) AS lost,
    avg((NOT fails)::INTEGER) AS first_pass_yield,
    avg((NOT fails_at_last)::INTEGER) AS final_yield
FROM ids
LEFT JOIN first_by_text USING (instrument_id)
GROUP BY ALL
