SELECT * EXCLUDE (plates, percentage) FROM rates_report
