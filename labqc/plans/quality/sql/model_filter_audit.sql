WITH used AS (
    SELECT instrument_id, count(*) AS tests, count(error_code_list) AS failed_tests
    FROM samples
    GROUP BY ALL
), matched AS (
    SELECT u.*, count(r.src_row) AS master_rows,
        count(*) FILTER (contains(instrument_model, '00')) AS family_rows
    FROM used u
    LEFT JOIN register r ON r.instrument_number IS NOT DISTINCT FROM u.instrument_id
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN master_rows = 0 THEN 'unregistered'
        WHEN family_rows = 0 THEN 'other_model'
        WHEN family_rows = 1 THEN 'kept'
        ELSE 'multiplied'
    END AS outcome,
    tests * family_rows AS numbered_tests
FROM matched
