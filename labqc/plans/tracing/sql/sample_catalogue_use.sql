SELECT e.src_row, error_type_id, error_type_name, count(error_code) AS tests
FROM error_type e
LEFT JOIN sample_codes ON error_code = error_type_id
WHERE supplier_id = 1000
GROUP BY ALL
