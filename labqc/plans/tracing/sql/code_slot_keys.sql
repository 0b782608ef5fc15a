SELECT src_row, name, src_row || '-' || coalesce(error_code, 'NA') AS test_and_code FROM used_slots
