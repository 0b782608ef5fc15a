SELECT src_row, test_record_id, plate FROM wells
