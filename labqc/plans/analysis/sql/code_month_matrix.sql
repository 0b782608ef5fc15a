SELECT country_code, year(test_date)::INTEGER AS test_year, error_code,
    count(*) FILTER (month(test_date) = 1) AS m01, count(*) FILTER (month(test_date) = 2) AS m02,
    count(*) FILTER (month(test_date) = 3) AS m03, count(*) FILTER (month(test_date) = 4) AS m04,
    count(*) FILTER (month(test_date) = 5) AS m05, count(*) FILTER (month(test_date) = 6) AS m06,
    count(*) FILTER (month(test_date) = 7) AS m07, count(*) FILTER (month(test_date) = 8) AS m08,
    count(*) FILTER (month(test_date) = 9) AS m09, count(*) FILTER (month(test_date) = 10) AS m10,
    count(*) FILTER (month(test_date) = 11) AS m11, count(*) FILTER (month(test_date) = 12) AS m12,
    count(*) AS year_total
FROM sample_codes
WHERE test_date IS NOT NULL
GROUP BY ALL
