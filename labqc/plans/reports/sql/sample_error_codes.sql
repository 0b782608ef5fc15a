SELECT * FROM sample_report
