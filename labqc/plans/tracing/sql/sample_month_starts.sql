SELECT test_date, month_start, count(*) AS row_count FROM samples GROUP BY ALL
