WITH delays AS (
    SELECT *, max(test_date) OVER (PARTITION BY instrument_id ORDER BY src_row) AS latest
    FROM wells
    WHERE instrument_id IS NOT NULL AND test_date IS NOT NULL
), arrivals AS (
    SELECT month_start, date_diff('month', month_start, latest)::INTEGER AS months_late,
        count(*) AS wells, count(*) FILTER (fails) AS failed
    FROM delays
    GROUP BY ALL
)
SELECT *,
    sum(wells) OVER so_far / sum(wells) OVER (PARTITION BY month_start) AS share_so_far,
    sum(failed) OVER so_far / sum(wells) OVER so_far AS failure_rate_so_far
FROM arrivals
WINDOW so_far AS (PARTITION BY month_start ORDER BY months_late)
