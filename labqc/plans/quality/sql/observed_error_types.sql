SELECT src_row, error_type_id, error_type_description
FROM error_type
SEMI JOIN sample_report ON error_code_list IS NOT DISTINCT FROM error_type_id
WHERE supplier_id = 1000
