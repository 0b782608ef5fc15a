SELECT w.src_row, w.instrument_id, model AS instrument_model, supplier_site_id
FROM wells w
LEFT JOIN register r ON r.instrument_id IS NOT DISTINCT FROM w.instrument_id
