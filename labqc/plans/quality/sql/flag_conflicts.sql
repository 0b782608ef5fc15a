WITH marked AS (
    SELECT *,
        is_patient_test IS NOT NULL AND is_control_test IS NOT NULL
            AND patient_test_error_flag IS NOT NULL AND control_test_error_flag IS NOT NULL
            AS complete,
        patient_test_error_flag OR control_test_error_flag AS flagged
    FROM pooled
)
SELECT feed, country_code, month_start, count(*) AS tests,
    count(*) FILTER (NOT complete) AS incomplete,
    count(*) FILTER (complete AND is_patient_test = is_control_test) AS unclear_role,
    count(*) FILTER (
        complete AND (
            patient_test_error_flag AND NOT is_patient_test
            OR control_test_error_flag AND NOT is_control_test
        )
    ) AS wrong_role,
    count(*) FILTER (complete AND fails AND NOT flagged) AS unflagged_failures,
    count(*) FILTER (complete AND NOT fails AND flagged) AS false_alarms
FROM marked
GROUP BY ALL
