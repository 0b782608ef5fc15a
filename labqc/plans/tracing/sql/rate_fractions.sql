SELECT * EXCLUDE (percentage) FROM rates_report
