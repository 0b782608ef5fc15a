SELECT test_date, strftime(test_date, '%Y-%m-%d') AS date_text, count(*) AS row_count
FROM wells
GROUP BY ALL
