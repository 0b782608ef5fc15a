SELECT error_type_id,
    CASE WHEN regexp_full_match(error_type_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN regexp_replace(error_type_id::DOUBLE::VARCHAR, '\.0$', '')
    END AS text_of_number,
    count(*) AS row_count
FROM wells
GROUP BY ALL
