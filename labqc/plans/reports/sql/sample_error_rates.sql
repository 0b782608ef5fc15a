WITH affected AS (
    SELECT test_month_year, error_code_list AS error_code, instrument_model, supplier_site_name,
        country_code, count(*) AS tests_affected
    FROM sample_report
    WHERE error_code_list IS NOT NULL
    GROUP BY ALL
), monthly AS (
    SELECT test_month_year, count(DISTINCT internal_id) AS tests FROM sample_report GROUP BY ALL
)
SELECT a.*, tests, tests_affected * 100 / tests AS percentage
FROM affected a
JOIN monthly m ON m.test_month_year IS NOT DISTINCT FROM a.test_month_year
