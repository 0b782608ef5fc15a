WITH tests AS (
    SELECT 'plate' AS feed, instrument_model, instrument_id, supplier_site_id, month_start,
        test_date
    FROM wells
    LEFT JOIN first_by_text USING (instrument_id)
    UNION ALL
    SELECT 'sample', instrument_model, instrument_text, supplier_site_id, month_start, test_date
    FROM samples
    LEFT JOIN first_by_number USING (instrument_id)
), days AS (
    SELECT *, count(*) AS day_tests
    FROM tests
    WHERE instrument_id IS NOT NULL AND test_date IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, quantile_cont(day_tests, 0.95) OVER (PARTITION BY feed, instrument_model) AS busy
    FROM days
)
SELECT feed, instrument_model, instrument_id, supplier_site_id, month_start,
    count(*) AS active_days, sum(day_tests)::BIGINT AS tests, max(busy) AS full_day,
    sum(day_tests) / sum(busy) AS utilisation
FROM rated
GROUP BY ALL
