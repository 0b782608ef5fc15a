SELECT 'plate' AS feed, src_row, instrument_id, instrument_number,
    upper(instrument_model) AS instrument_model, supplier_site_id
FROM register r
SEMI JOIN wells w ON w.instrument_id IS NOT DISTINCT FROM r.instrument_id
UNION ALL
SELECT 'sample', src_row, instrument_id, instrument_number, upper(instrument_model),
    supplier_site_id
FROM register r
SEMI JOIN samples s ON s.instrument_id IS NOT DISTINCT FROM r.instrument_number
