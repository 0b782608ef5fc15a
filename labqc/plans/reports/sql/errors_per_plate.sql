SELECT plate, test_month_year, instrument_model, supplier_site_name, country_code, w.error_type_id,
    count(*) AS errors, count(DISTINCT w.src_row) AS wells
FROM matched_wells w
LEFT JOIN error_type e ON e.error_type_id IS NOT DISTINCT FROM w.error_type_id
WHERE fails
GROUP BY ALL
