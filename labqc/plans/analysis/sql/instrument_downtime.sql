WITH pauses AS (
    SELECT instrument_id, test_date AS last_active,
        lead(test_date) OVER (PARTITION BY instrument_id ORDER BY test_date) AS next_active,
        next_active - last_active - 1 AS idle_days
    FROM (SELECT DISTINCT instrument_id, test_date FROM wells)
    WHERE instrument_id IS NOT NULL AND test_date IS NOT NULL
    QUALIFY idle_days >= 14
)
SELECT p.*, first(error_type_id ORDER BY test_date DESC, src_row DESC) AS last_error_code,
    max(test_date) AS last_error_date
FROM pauses p
LEFT JOIN wells w
    ON w.instrument_id = p.instrument_id AND test_date <= last_active AND error_type_id IS NOT NULL
GROUP BY ALL
