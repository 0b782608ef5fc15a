SELECT * FROM rates_report ORDER BY ALL NULLS LAST
