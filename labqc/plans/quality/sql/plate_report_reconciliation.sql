WITH marked AS (
    SELECT *,
        error_type_id IS NOT NULL AND EXISTS (
            SELECT 1 FROM test_type t
            WHERE t.test_type_id IS NOT DISTINCT FROM w.test_type_id
                AND test_type_psm IN ('EID', 'EID/VL', 'VL')
        ) AS in_details
    FROM wells w
), counted AS (
    SELECT test_month_year, country_code, count(*) AS wells,
        count(*) FILTER (in_details AND fails) AS in_both,
        count(*) FILTER (in_details AND NOT fails) AS details_only,
        count(*) FILTER (NOT in_details AND fails) AS rates_only,
        count(*) FILTER (NOT in_details AND NOT fails) AS in_neither
    FROM marked
    GROUP BY ALL
)
SELECT c.*, count(d.error_type_id) AS detail_rows
FROM counted c
LEFT JOIN details_report d
    ON d.test_month_year IS NOT DISTINCT FROM c.test_month_year
    AND d.country_code IS NOT DISTINCT FROM c.country_code
GROUP BY ALL
