SELECT w.src_row, error_type_id, error_type_name, error_type_description
FROM wells w
LEFT JOIN error_type USING (error_type_id)
WHERE error_type_id IS NOT NULL
