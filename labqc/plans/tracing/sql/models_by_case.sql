SELECT instrument_model, upper(instrument_model) AS upper_cased, count(*) AS row_count
FROM wells w
LEFT JOIN register r ON r.instrument_id IS NOT DISTINCT FROM w.instrument_id
GROUP BY ALL
