WITH calendar AS (
    SELECT supplier_site_id, (SELECT max(month_start) FROM pooled) AS horizon,
        unnest(generate_series(
            min(month_start), (SELECT max(month_start) FROM pooled), INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM pooled
    WHERE supplier_site_id IS NOT NULL
    GROUP BY supplier_site_id
), silent AS (
    SELECT *,
        date_diff('month', horizon, month_start)
            - row_number() OVER (PARTITION BY supplier_site_id ORDER BY month_start) AS run
    FROM calendar
    ANTI JOIN pooled USING (supplier_site_id, month_start)
)
SELECT supplier_site_id, min(month_start) AS gap_start, max(month_start) AS gap_end,
    count(*) AS months, bool_or(month_start = horizon) AS still_silent
FROM silent
GROUP BY supplier_site_id, run
