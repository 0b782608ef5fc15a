SELECT * FROM test_activity_plate WHERE error_count > 0
