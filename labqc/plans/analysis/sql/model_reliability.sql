WITH days AS (
    SELECT instrument_id, test_date, count(*) FILTER (fails) >= greatest(5, count(*) / 5) AS is_bad
    FROM wells
    WHERE instrument_id IS NOT NULL AND test_date IS NOT NULL
    GROUP BY instrument_id, test_date
), looking_ahead AS (
    SELECT *,
        min(test_date) FILTER (is_bad) OVER (PARTITION BY instrument_id ORDER BY test_date DESC)
            AS next_bad_day
    FROM days
), lengths AS (
    SELECT instrument_model, active_days, count(*) AS spells, count(next_bad_day) AS bad_days
    FROM (
        SELECT instrument_id, next_bad_day, count(*) AS active_days FROM looking_ahead GROUP BY ALL
    )
    LEFT JOIN first_by_text USING (instrument_id)
    GROUP BY ALL
), risks AS (
    SELECT *,
        sum(spells) OVER (PARTITION BY instrument_model ORDER BY active_days DESC)::BIGINT
            AS at_risk
    FROM lengths
)
SELECT *,
    product(1 - bad_days / at_risk) OVER (PARTITION BY instrument_model ORDER BY active_days)
        AS survival
FROM risks
