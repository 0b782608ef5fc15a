WITH listed AS (
    SELECT src_row, unnest(items) AS item, generate_subscripts(items, 1) AS slot FROM samples
), held AS (
    SELECT src_row, upper(trim(item, ' ')) AS error_code,
        bool_or(slot <= 9 AND item = upper(trim(item, ' '))) AS is_exact,
        bool_or(slot <= 9) AS in_slot
    FROM listed
    GROUP BY ALL
)
SELECT error_code, count(*) AS tests,
    count(*) FILTER (is_exact) AS reported,
    count(*) FILTER (in_slot AND NOT is_exact) AS misspelt,
    count(*) FILTER (NOT in_slot) AS cut_off
FROM held
WHERE error_code <> ''
GROUP BY ALL
