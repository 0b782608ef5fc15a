SELECT src_row, name, error_code FROM used_slots WHERE NOT is_repeat
