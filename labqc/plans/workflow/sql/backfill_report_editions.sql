WITH arrived AS (
    SELECT src_row, day::DATE AS run_date
    FROM (SELECT src_row, min(arrived_at) AS arrived_at FROM plate_arrivals GROUP BY ALL)
    JOIN generate_series(DATE '2023-02-01', DATE '2025-02-01', INTERVAL 1 MONTH) runs(day)
        ON arrived_at < day
), affected AS (
    SELECT run_date, test_month_year, error_type_id, instrument_model, supplier_site_name,
        country_code, count(DISTINCT [plate]) AS plates_affected
    FROM matched_wells JOIN arrived USING (src_row)
    WHERE fails
    GROUP BY ALL
), first_rows AS (
    SELECT run_date, test_month_year
    FROM wells JOIN arrived USING (src_row)
    QUALIFY row_number() OVER (PARTITION BY run_date, plate ORDER BY src_row) = 1
)
SELECT a.*, plates, plates_affected * 100 / plates AS percentage
FROM affected a
LEFT JOIN (SELECT *, count(*) AS plates FROM first_rows GROUP BY run_date, test_month_year) m
    ON m.run_date = a.run_date AND m.test_month_year IS NOT DISTINCT FROM a.test_month_year
