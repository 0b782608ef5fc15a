SELECT src_row, name, error_code, listed_description AS error_type_description FROM described_slots
