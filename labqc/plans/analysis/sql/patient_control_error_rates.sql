WITH first_assays AS (
    SELECT * FROM test_type
    QUALIFY row_number() OVER (PARTITION BY test_type_id ORDER BY src_row) = 1
), marked AS (
    SELECT *,
        is_patient_test AND is_excluded IS NOT TRUE AS patient,
        is_control_test AND is_excluded IS NOT TRUE AS control
    FROM pooled
    LEFT JOIN first_assays USING (test_type_id)
)
SELECT feed, test_type_psm, country_code, month_start,
    count(*) FILTER (is_excluded) AS excluded_rows,
    count(*) FILTER (patient) AS patient_tests,
    count(*) FILTER (patient AND patient_test_error_flag) AS patient_errors,
    patient_errors / nullif(patient_tests, 0) AS patient_rate,
    count(*) FILTER (control) AS control_tests,
    count(*) FILTER (control AND control_test_error_flag) AS control_errors,
    control_errors / nullif(control_tests, 0) AS control_rate
FROM marked
GROUP BY feed, test_type_psm, country_code, month_start
