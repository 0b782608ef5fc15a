SELECT internal_id, src_row, register_row FROM family_tests
