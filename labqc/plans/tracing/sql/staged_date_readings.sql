SELECT test_date, parsed_date, count(*) AS row_count FROM staged GROUP BY ALL
