WITH delays AS (
    SELECT *, max(test_date) OVER (PARTITION BY instrument_id ORDER BY src_row) AS latest
    FROM wells
    WHERE instrument_id IS NOT NULL AND test_date IS NOT NULL
)
SELECT instrument_id, month_start, count(*) AS wells,
    count(*) FILTER (latest - test_date > 7) AS late_wells,
    count(*) FILTER (date_trunc('month', latest) > month_start) AS after_month_end,
    max(latest - test_date) AS max_delay_days,
    avg(latest - test_date) AS mean_delay_days
FROM delays
GROUP BY ALL
