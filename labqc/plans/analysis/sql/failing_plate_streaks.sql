WITH plates AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY test_date, src_row) AS nth
    FROM first_wells
    WHERE plate IS NOT NULL AND instrument_id IS NOT NULL AND test_date IS NOT NULL
), bad AS (
    SELECT *, nth - row_number() OVER (PARTITION BY instrument_id ORDER BY nth) AS run
    FROM plates
    WHERE plate_failed * 10 >= plate_wells
)
SELECT instrument_id, arg_min(plate, nth) AS first_plate, arg_max(plate, nth) AS last_plate,
    min(test_date) AS start_date, max(test_date) AS end_date, count(*) AS plates,
    sum(plate_wells)::BIGINT AS wells, sum(plate_failed)::BIGINT AS failed_wells
FROM bad
GROUP BY instrument_id, run
HAVING count(*) >= 2
