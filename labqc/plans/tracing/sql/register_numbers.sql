SELECT r.src_row, r.instrument_id, instrument_number, count(s.src_row) AS tests
FROM register r
LEFT JOIN samples s ON s.instrument_id IS NOT DISTINCT FROM r.instrument_number
GROUP BY ALL
