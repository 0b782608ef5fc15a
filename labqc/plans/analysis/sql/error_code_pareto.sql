WITH counted AS (
    SELECT instrument_model, error_type_id, count(*) AS failed_wells
    FROM wells
    LEFT JOIN first_by_text USING (instrument_id)
    WHERE fails AND error_type_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranked)::INTEGER AS place,
    failed_wells / sum(failed_wells) OVER model AS share,
    sum(failed_wells) OVER ranked / sum(failed_wells) OVER model AS cumulative_share,
    5 * (sum(failed_wells) OVER ranked - failed_wells) < 4 * sum(failed_wells) OVER model AS vital
FROM counted
WINDOW model AS (PARTITION BY instrument_model),
    ranked AS (PARTITION BY instrument_model ORDER BY failed_wells DESC, error_type_id)
