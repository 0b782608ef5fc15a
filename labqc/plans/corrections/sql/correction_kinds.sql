WITH last_rows AS (
    SELECT * FROM wells
    QUALIFY row_number() OVER (PARTITION BY test_record_id ORDER BY src_row DESC) = 1
)
SELECT n.country_code, date_trunc('month', n.test_date)::DATE AS month_start,
    CASE
        WHEN o.src_row IS NULL THEN 'new_well'
        WHEN o.fails AND coalesce(n.error_count, 0) <= 0 THEN 'failure_withdrawn'
        WHEN NOT o.fails AND n.error_count > 0 THEN 'failure_added'
        WHEN o.error_type_id IS DISTINCT FROM n.error_type_id THEN 'code_changed'
        WHEN o.test_date IS DISTINCT FROM n.test_date THEN 'date_changed'
        WHEN (
            o.instrument_id, o.country_code, o.test_type_id, o.error_count, o.is_patient_test,
            o.is_control_test, o.patient_test_error_flag, o.control_test_error_flag,
            o.excluded_tests
        ) IS DISTINCT FROM (
            n.instrument_id, n.country_code, n.test_type_id, n.error_count, n.is_patient_test,
            n.is_control_test, n.patient_test_error_flag, n.control_test_error_flag,
            n.excluded_tests
        ) THEN 'other_change'
        ELSE 'no_change'
    END AS kind,
    count(*) AS wells
FROM winners n
LEFT JOIN last_rows o USING (test_record_id)
GROUP BY ALL
