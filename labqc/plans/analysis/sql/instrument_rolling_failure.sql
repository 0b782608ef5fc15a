WITH days AS (
    SELECT instrument_id, test_date, count(*) AS wells, count(*) FILTER (fails) AS failed
    FROM wells
    GROUP BY ALL
)
SELECT d.*, sum(e.wells)::BIGINT AS wells_28d, sum(e.failed)::BIGINT AS failed_28d,
    sum(e.failed) / sum(e.wells) AS failure_rate_28d
FROM days d
JOIN days e ON e.instrument_id = d.instrument_id AND d.test_date - e.test_date BETWEEN 0 AND 27
GROUP BY ALL
