SELECT src_row, name, error_code, is_repeat FROM used_slots
