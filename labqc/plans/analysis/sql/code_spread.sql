WITH raised AS (
    SELECT error_type_id, instrument_id, month_start, min(test_date) AS first_date
    FROM wells
    WHERE error_type_id IS NOT NULL AND instrument_id IS NOT NULL AND test_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    count(DISTINCT instrument_id) FILTER (r.month_start = m.month_start) AS instruments,
    count(DISTINCT instrument_id)
        - count(DISTINCT instrument_id) FILTER (r.month_start < m.month_start) AS new_instruments,
    count(DISTINCT instrument_id) AS instruments_so_far,
    min(first_date) AS first_seen
FROM (SELECT DISTINCT error_type_id, month_start FROM raised) m
JOIN raised r ON r.error_type_id = m.error_type_id AND r.month_start <= m.month_start
GROUP BY ALL
