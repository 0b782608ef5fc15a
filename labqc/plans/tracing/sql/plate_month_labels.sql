SELECT test_date, test_month_year, count(*) AS row_count FROM wells GROUP BY ALL
