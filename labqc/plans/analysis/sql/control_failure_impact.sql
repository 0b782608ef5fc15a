WITH plates AS (
    SELECT first(instrument_id ORDER BY src_row) AS instrument_id,
        CASE bool_or(fails) FILTER (is_control_test)
            WHEN true THEN 'failed' WHEN false THEN 'passed' ELSE 'absent'
        END AS control_state,
        count(*) FILTER (is_patient_test) AS patients,
        count(*) FILTER (is_patient_test AND fails) AS lost
    FROM wells
    WHERE plate IS NOT NULL
    GROUP BY plate
)
SELECT instrument_id, control_state, count(*) AS plates, sum(patients)::BIGINT AS patient_wells,
    sum(lost)::BIGINT AS failed_patient_wells,
    sum(lost) / nullif(sum(patients), 0) AS patient_failure_rate
FROM plates
GROUP BY ALL
