SELECT test_month_year, count(*) AS plates FROM first_wells GROUP BY ALL
