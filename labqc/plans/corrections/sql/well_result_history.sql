WITH observed AS (
    SELECT test_record_id, loaded_at, stage_id, error_type_id, error_count
    FROM staged_wells
    WHERE test_record_id IS NOT NULL
    UNION ALL
    SELECT test_record_id, NULL, NULL, error_type_id, error_count
    FROM test_activity_plate
    SEMI JOIN staged_wells USING (test_record_id)
    QUALIFY row_number() OVER (PARTITION BY test_record_id ORDER BY src_row DESC) = 1
), starts AS (
    SELECT * FROM observed
    WINDOW w AS (PARTITION BY test_record_id ORDER BY loaded_at NULLS FIRST, stage_id)
    QUALIFY row_number() OVER w = 1
        OR error_type_id IS DISTINCT FROM lag(error_type_id) OVER w
        OR error_count IS DISTINCT FROM lag(error_count) OVER w
)
SELECT test_record_id, row_number() OVER w AS version_no, error_type_id, error_count,
    loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
    lead(loaded_at) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY test_record_id ORDER BY loaded_at NULLS FIRST, stage_id)
