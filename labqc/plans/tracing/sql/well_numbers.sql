SELECT src_row, test_record_id, well_number FROM wells
