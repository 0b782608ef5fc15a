WITH both_feeds AS (
    SELECT 'plate' AS feed, instrument_id, country_code, test_date FROM wells
    UNION ALL
    SELECT 'sample', instrument_text, country_code, test_date FROM samples
), named AS (
    SELECT feed, instrument_id, country_code, count(*) AS tests,
        min(test_date) AS first_date, max(test_date) AS last_date
    FROM both_feeds
    WHERE instrument_id IS NOT NULL AND country_code IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    arg_min(country_code, (-tests, country_code)) OVER instrument AS usual_country,
    tests / sum(tests) OVER instrument AS share
FROM named
WINDOW instrument AS (PARTITION BY feed, instrument_id)
QUALIFY country_code <> usual_country
