SELECT 'instrument' AS lookup, instrument_id AS key_text, instrument_model AS label,
    supplier_site_id, NULL::VARCHAR AS error_type_description
FROM instrument_master l SEMI JOIN wells w ON w.instrument_id IS NOT DISTINCT FROM l.instrument_id
UNION ALL
SELECT 'site', supplier_site_id::VARCHAR, supplier_site_name, supplier_site_id, NULL
FROM site l SEMI JOIN (
    SELECT i.supplier_site_id
    FROM wells w LEFT JOIN instrument_master i ON w.instrument_id IS NOT DISTINCT FROM i.instrument_id
) p ON p.supplier_site_id IS NOT DISTINCT FROM l.supplier_site_id
UNION ALL
SELECT 'assay', test_type_id::VARCHAR, test_type_psm, NULL, NULL
FROM test_type l SEMI JOIN wells w ON w.test_type_id IS NOT DISTINCT FROM l.test_type_id
UNION ALL
SELECT 'code', error_type_id, error_type_name, NULL, error_type_description
FROM error_type l SEMI JOIN wells w ON w.error_type_id IS NOT DISTINCT FROM l.error_type_id
