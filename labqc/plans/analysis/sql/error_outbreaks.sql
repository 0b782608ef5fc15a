WITH dated AS (
    SELECT *, date_trunc('week', test_date)::DATE AS week_start FROM wells
), candidates AS (
    SELECT country_code, week_start, error_type_id, count(*) AS hits,
        count(DISTINCT instrument_id) AS instruments
    FROM dated
    WHERE fails AND error_type_id IS NOT NULL
    GROUP BY ALL
    HAVING hits >= 5 AND instruments >= 2
), compared AS (
    SELECT c.country_code, c.week_start, c.error_type_id,
        count(*) FILTER (d.week_start = c.week_start) AS wells, hits, instruments,
        count(*) FILTER (d.week_start < c.week_start) AS baseline_wells,
        count(*) FILTER (
            d.week_start < c.week_start AND fails AND d.error_type_id = c.error_type_id
        ) AS baseline_hits
    FROM candidates c
    JOIN dated d ON d.country_code = c.country_code AND c.week_start - d.week_start BETWEEN 0 AND 56
    GROUP BY ALL
)
SELECT * FROM compared
WHERE baseline_wells > 0 AND hits * baseline_wells > 3 * baseline_hits * wells
