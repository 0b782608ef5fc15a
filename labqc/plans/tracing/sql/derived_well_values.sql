SELECT src_row, plate, well_number, strftime(test_date, '%Y-%m-%d') AS test_date, test_month_year
FROM wells
