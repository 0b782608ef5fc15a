WITH attempts AS (
    SELECT * FROM wells
    WHERE test_record_id IS NOT NULL AND test_date IS NOT NULL
    QUALIFY src_row = max(src_row) OVER (PARTITION BY test_record_id, test_date)
)
SELECT a.error_type_id, count(*) AS failures, count(r.src_row) AS retested,
    count(*) FILTER (NOT r.fails) AS recovered,
    count(*) FILTER (r.fails AND r.error_type_id IS NOT DISTINCT FROM a.error_type_id)
        AS same_error,
    avg(r.test_date - a.test_date) AS mean_days,
    max(r.test_date - a.test_date) AS max_days
FROM attempts a
ASOF LEFT JOIN attempts r ON r.test_record_id = a.test_record_id AND a.test_date < r.test_date
WHERE a.fails
GROUP BY ALL
