SELECT src_row, name, error_code, error_type_description FROM described_slots
