SELECT plate, first(instrument_id ORDER BY src_row) AS instrument_id,
    count(DISTINCT instrument_id) AS instruments,
    min(test_date) AS first_date,
    max(test_date) AS last_date,
    count(DISTINCT month_start) AS months,
    count(*) AS wells,
    count(DISTINCT test_record_id) AS record_ids,
    count(*) FILTER (fails) AS failed_wells,
    count(*) FILTER (fails AND is_control_test) AS failed_controls,
    list_sort(list_distinct(list(if(fails, error_type_id, NULL)))) AS error_codes
FROM wells
GROUP BY plate
