SELECT * EXCLUDE (supplier_site_name, internal_id) FROM family_tests
