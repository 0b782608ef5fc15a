WITH days AS (
    SELECT instrument_id, test_date, count(*) AS n, count(*) FILTER (fails) AS failed
    FROM wells
    WHERE test_date IS NOT NULL
    GROUP BY ALL
), splits AS (
    SELECT instrument_id, d.test_date AS change_date,
        (sum(e.n) FILTER (e.test_date < d.test_date))::BIGINT AS wells_before,
        (sum(e.n) FILTER (e.test_date >= d.test_date))::BIGINT AS wells_after,
        sum(e.failed) FILTER (e.test_date < d.test_date) / wells_before AS rate_before,
        sum(e.failed) FILTER (e.test_date >= d.test_date) / wells_after AS rate_after,
        wells_before * wells_after / (wells_before + wells_after) * pow(rate_after - rate_before, 2)
            AS score
    FROM days d
    JOIN days e USING (instrument_id)
    GROUP BY instrument_id, d.test_date
), best AS (
    SELECT * FROM splits QUALIFY score >= max(score) OVER (PARTITION BY instrument_id) * (1 - 1e-9)
)
SELECT * FROM best QUALIFY change_date = min(change_date) OVER (PARTITION BY instrument_id)
