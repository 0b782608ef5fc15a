SELECT * FROM test_activity_plate WHERE error_type_id IS NOT NULL
