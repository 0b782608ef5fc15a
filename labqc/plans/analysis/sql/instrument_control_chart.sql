WITH weeks AS (
    SELECT instrument_id, date_trunc('week', test_date)::DATE AS week_start, count(*) AS tests,
        count(error_code_list) AS failed, avg(fails::INTEGER) AS failure_rate
    FROM samples
    WHERE instrument_id IS NOT NULL AND test_date IS NOT NULL
    GROUP BY ALL
), based AS (
    SELECT w.*, sum(e.failed) / sum(e.tests) AS baseline_rate
    FROM weeks w
    LEFT JOIN weeks e
        ON e.instrument_id = w.instrument_id AND w.week_start - e.week_start BETWEEN 7 AND 84
    GROUP BY ALL
)
SELECT *,
    baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / tests) AS upper_limit,
    coalesce(failure_rate - upper_limit > 1e-9, false) AS out_of_control
FROM based
