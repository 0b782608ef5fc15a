WITH rated AS (
    SELECT *,
        avg(fails::INTEGER) OVER (PARTITION BY instrument_model, test_type_id, month_start)
            AS peer_rate
    FROM wells
    LEFT JOIN first_by_text USING (instrument_id)
)
SELECT supplier_site_id, count(*) AS wells, count(*) FILTER (fails) AS failed,
    sum(peer_rate) AS expected,
    failed / nullif(expected, 0) AS ratio,
    expected + 3 * sqrt(expected) AS upper_limit,
    failed - upper_limit > 0.000001 AS above_limit
FROM rated
GROUP BY supplier_site_id
