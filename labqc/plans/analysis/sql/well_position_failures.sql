WITH positions AS (
    SELECT instrument_model, well_position, count(*) AS wells, count(*) FILTER (fails) AS failed,
        avg(fails::INTEGER) AS failure_rate
    FROM wells
    LEFT JOIN first_by_text USING (instrument_id)
    WHERE well_position IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, max(p.failure_rate) / nullif(sum(o.failed) / sum(o.wells), 0) AS relative_risk
FROM positions p
LEFT JOIN positions o
    ON o.instrument_model IS NOT DISTINCT FROM p.instrument_model
    AND o.well_position <> p.well_position
GROUP BY ALL
