SELECT (4 - bit_count(grouping(test_year, country_code, supplier_site_id, feed)))::INTEGER AS depth,
    test_year, country_code, supplier_site_id, feed,
    count(*) AS tests,
    count(*) FILTER (fails) AS failed,
    count(DISTINCT feed || instrument_id) AS instruments,
    failed / tests AS failure_rate
FROM (SELECT *, year(month_start)::INTEGER AS test_year FROM pooled)
GROUP BY ROLLUP (test_year, country_code, supplier_site_id, feed)
HAVING tests > 0
