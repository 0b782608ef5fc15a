WITH months AS (
    SELECT supplier_site_id, month_start, count(*) AS tests, count(*) FILTER (fails) AS failed,
        avg(fails::INTEGER) AS failure_rate
    FROM pooled
    WHERE month_start IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    max(e.failure_rate) FILTER (date_diff('month', e.month_start, m.month_start) = 1)
        AS previous_month_rate,
    max(e.failure_rate) FILTER (date_diff('month', e.month_start, m.month_start) = 12)
        AS previous_year_rate,
    sum(e.failed) FILTER (year(e.month_start) = year(m.month_start))
        / sum(e.tests) FILTER (year(e.month_start) = year(m.month_start)) AS year_to_date_rate
FROM months m
JOIN months e
    ON e.supplier_site_id IS NOT DISTINCT FROM m.supplier_site_id AND e.month_start <= m.month_start
GROUP BY ALL
