WITH entries AS (
    SELECT 'instrument_text' AS lookup, instrument_id AS key_text,
        [instrument_model, supplier_site_id::VARCHAR] AS payload
    FROM register
    UNION ALL
    SELECT 'instrument_number', regexp_replace((instrument_number + 0)::VARCHAR, '\.0$', ''),
        [instrument_model, supplier_site_id::VARCHAR]
    FROM register
    UNION ALL
    SELECT 'test_type', test_type_id::VARCHAR, [test_type_psm] FROM test_type
    UNION ALL
    SELECT 'error_type', error_type_id,
        [supplier_id::VARCHAR, error_type_name, error_type_description]
    FROM error_type
    UNION ALL
    SELECT 'site', supplier_site_id::VARCHAR, [supplier_site_name] FROM site
), uses AS (
    SELECT 'instrument_text' AS lookup, instrument_id AS key_text FROM wells
    UNION ALL
    SELECT 'instrument_number', instrument_text FROM samples
    UNION ALL
    SELECT 'test_type', test_type_id::VARCHAR FROM wells
    UNION ALL
    SELECT 'error_type', error_type_id FROM wells
    UNION ALL
    SELECT 'site', supplier_site_id::VARCHAR FROM instrument_master
), repeated AS (
    SELECT lookup, key_text, count(*) AS lookup_rows, count(DISTINCT payload) AS variants
    FROM entries
    GROUP BY ALL
    HAVING lookup_rows > 1
)
SELECT r.*, count(u.lookup) AS referring_rows, count(u.lookup) * (lookup_rows - 1) AS extra_rows
FROM repeated r
LEFT JOIN uses u ON u.lookup = r.lookup AND u.key_text IS NOT DISTINCT FROM r.key_text
GROUP BY r.lookup, r.key_text, lookup_rows, variants
