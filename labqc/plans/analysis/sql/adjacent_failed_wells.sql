WITH hits AS (
    SELECT DISTINCT plate, error_type_id, well_position,
        well_position - dense_rank() OVER (PARTITION BY plate, error_type_id ORDER BY well_position)
            AS run
    FROM wells
    WHERE fails AND error_type_id IS NOT NULL AND well_position IS NOT NULL
)
SELECT plate, error_type_id, min(well_position) AS first_position,
    max(well_position) AS last_position, count(*)::INTEGER AS run_length
FROM hits
GROUP BY plate, error_type_id, run
HAVING run_length >= 3
