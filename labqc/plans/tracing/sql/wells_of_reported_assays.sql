SELECT w.src_row, w.test_type_id, test_type_psm
FROM wells w
LEFT JOIN test_type t ON t.test_type_id IS NOT DISTINCT FROM w.test_type_id
WHERE test_type_psm IN ('EID', 'EID/VL', 'VL')
