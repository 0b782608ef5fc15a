WITH placed AS (
    SELECT *,
        count(DISTINCT [plate]) OVER (PARTITION BY supplier_site_id, month_start) AS site_plates
    FROM wells
    LEFT JOIN first_by_text USING (instrument_id)
    LEFT JOIN first_sites USING (supplier_site_id)
)
SELECT supplier_site_id, supplier_site_name, month_start, error_type_id,
    count(DISTINCT [plate]) AS plates_affected, site_plates,
    plates_affected * 100 / site_plates AS percentage
FROM placed
WHERE fails
GROUP BY supplier_site_id, supplier_site_name, month_start, error_type_id, site_plates
