SELECT test_date, test_month_year, count(*) AS row_count FROM samples GROUP BY ALL
