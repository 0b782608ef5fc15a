SELECT src_row, items[1] AS a, items[2] AS b, items[3] AS c, items[4] AS d, items[5] AS e,
    items[6] AS f, items[7] AS g, items[8] AS h, items[9] AS i,
    coalesce(len(items[10:]), 0) AS dropped_items
FROM samples
