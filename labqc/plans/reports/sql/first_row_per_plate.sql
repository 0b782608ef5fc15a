SELECT plate, src_row, well_number, instrument_id, country_code, test_date, test_month_year
FROM first_wells
