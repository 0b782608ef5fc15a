SELECT src_row, name, error_code FROM all_slots
