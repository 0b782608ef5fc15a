WITH cells AS (
    SELECT 'plate' AS feed, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (src_row))::VARCHAR FROM test_activity_plate)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sample', column_name, cell
    FROM (
        SELECT instrument_text AS instrument_id,
            COLUMNS(t.* EXCLUDE (src_row, instrument_id))::VARCHAR
        FROM test_activity_sample t
        JOIN samples s ON s.src_row = t.src_row
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT feed, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    SELECT 'plate', column_name, NULL, 0 FROM (DESCRIBE test_activity_plate)
    UNION ALL
    SELECT 'sample', column_name, NULL, 0 FROM (DESCRIBE test_activity_sample)
)
SELECT feed, column_name, sum(n)::BIGINT AS row_count,
    (sum(n) FILTER (cell IS NULL))::BIGINT AS null_count,
    count(cell) AS distinct_count,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM frequencies
WHERE column_name <> 'src_row'
GROUP BY ALL
