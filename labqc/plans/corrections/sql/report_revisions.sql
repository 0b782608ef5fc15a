WITH editions AS (
    SELECT *, true AS is_old FROM rates_report
    UNION ALL
    SELECT *, false FROM merged_rates
)
SELECT test_month_year, error_type_id, instrument_model, supplier_site_name, country_code,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_old) THEN 'removed' ELSE 'added' END
        AS revision,
    max(plates_affected) FILTER (is_old) AS old_plates_affected,
    max(plates_affected) FILTER (NOT is_old) AS new_plates_affected,
    max(plates) FILTER (is_old) AS old_plates,
    max(plates) FILTER (NOT is_old) AS new_plates,
    max(percentage) FILTER (is_old) AS old_percentage,
    max(percentage) FILTER (NOT is_old) AS new_percentage
FROM editions
GROUP BY ALL
HAVING old_plates_affected IS DISTINCT FROM new_plates_affected
    OR old_plates IS DISTINCT FROM new_plates
