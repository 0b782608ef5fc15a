SELECT test_record_id, count(*) AS copies,
    count(DISTINCT (
        instrument_id, country_code, test_type_id, error_type_id, error_count, test_date,
        is_patient_test, is_control_test, patient_test_error_flag, control_test_error_flag,
        excluded_tests
    )) AS versions,
    min(src_row) AS first_src_row,
    max(src_row) AS last_src_row,
    list_sort(list_distinct([
        if(count(DISTINCT [instrument_id]) > 1, 'instrument_id', NULL),
        if(count(DISTINCT [country_code]) > 1, 'country_code', NULL),
        if(count(DISTINCT [test_type_id]) > 1, 'test_type_id', NULL),
        if(count(DISTINCT [error_type_id]) > 1, 'error_type_id', NULL),
        if(count(DISTINCT [error_count]) > 1, 'error_count', NULL),
        if(count(DISTINCT [test_date]) > 1, 'test_date', NULL),
        if(count(DISTINCT [is_patient_test]) > 1, 'is_patient_test', NULL),
        if(count(DISTINCT [is_control_test]) > 1, 'is_control_test', NULL),
        if(count(DISTINCT [patient_test_error_flag]) > 1, 'patient_test_error_flag', NULL),
        if(count(DISTINCT [control_test_error_flag]) > 1, 'control_test_error_flag', NULL),
        if(count(DISTINCT [excluded_tests]) > 1, 'excluded_tests', NULL)
    ])) AS differing_columns
FROM test_activity_plate
WHERE test_record_id IS NOT NULL
GROUP BY test_record_id
HAVING copies > 1
