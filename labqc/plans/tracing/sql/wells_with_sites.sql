SELECT src_row, instrument_id, supplier_site_id, supplier_site_name FROM matched_wells
