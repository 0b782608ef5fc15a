SELECT 'plate' AS feed, src_row, error_type_id AS error_code, error_type_description, instrument_id,
    instrument_model, supplier_site_id, supplier_site_name, country_code, test_type_id, test_date,
    month_start
FROM wells
LEFT JOIN first_by_text USING (instrument_id)
LEFT JOIN first_sites USING (supplier_site_id)
LEFT JOIN first_codes USING (error_type_id)
WHERE error_type_id IS NOT NULL
UNION ALL
SELECT 'sample', src_row, error_code, error_type_description, instrument_text,
    instrument_model, supplier_site_id, supplier_site_name, country_code, test_type_id, test_date,
    month_start
FROM sample_codes
LEFT JOIN first_by_number USING (instrument_id)
LEFT JOIN first_sites USING (supplier_site_id)
LEFT JOIN first_sample_codes ON error_type_id = error_code
