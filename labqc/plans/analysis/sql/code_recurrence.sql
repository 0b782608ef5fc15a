WITH days AS (
    SELECT *,
        test_date - lag(test_date) OVER (PARTITION BY instrument_id, error_code ORDER BY test_date)
            AS gap
    FROM (SELECT DISTINCT instrument_id, error_code, test_date FROM sample_codes)
    WHERE instrument_id IS NOT NULL AND test_date IS NOT NULL
)
SELECT instrument_id, error_code, count(*) AS error_days, min(test_date) AS first_date,
    max(test_date) AS last_date, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
    max(gap) AS max_gap_days
FROM days
GROUP BY ALL
