WITH counted AS (
    SELECT supplier_site_id, date_trunc('quarter', test_date)::DATE AS quarter_start, error_type_id,
        count(DISTINCT [plate]) AS plates_affected, count(*) AS failed_wells
    FROM wells
    LEFT JOIN first_by_text USING (instrument_id)
    WHERE fails AND error_type_id IS NOT NULL AND test_date IS NOT NULL
    GROUP BY ALL
)
SELECT supplier_site_id, quarter_start,
    row_number() OVER (
        PARTITION BY supplier_site_id, quarter_start
        ORDER BY plates_affected DESC, failed_wells DESC, error_type_id
    )::INTEGER AS place,
    error_type_id, error_type_name, plates_affected, failed_wells
FROM counted
LEFT JOIN first_codes USING (error_type_id)
QUALIFY place <= 5
