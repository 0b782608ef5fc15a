WITH used AS (
    SELECT 'plate_instrument' AS link, instrument_id AS key_text FROM wells
    UNION ALL
    SELECT 'plate_code', error_type_id FROM wells
    UNION ALL
    SELECT 'sample_code', error_code FROM sample_codes
), listed AS (
    SELECT 'plate_instrument' AS link, instrument_id AS key_text, src_row FROM instrument_master
    UNION ALL
    SELECT 'plate_code', error_type_id, src_row FROM error_type
    UNION ALL
    SELECT 'sample_code', error_type_id, src_row FROM error_type WHERE supplier_id = 1000
), forms AS (
    SELECT key_text, ltrim(regexp_replace(lower(key_text), '[^\pL\p{Nd}]', '', 'g'), '0') AS form
    FROM (SELECT key_text FROM used UNION SELECT key_text FROM listed)
), unmatched AS (
    SELECT link, key_text, form, count(*) AS row_count
    FROM used
    ANTI JOIN listed USING (link, key_text)
    JOIN forms USING (key_text)
    WHERE form <> ''
    GROUP BY ALL
)
SELECT link, u.key_text, arg_min(l.key_text, src_row) AS suggested_key,
    count(DISTINCT l.key_text) AS candidates, row_count
FROM unmatched u
JOIN (SELECT * FROM listed JOIN forms USING (key_text)) l USING (link, form)
GROUP BY ALL
