SELECT *, TIMESTAMP '2026-01-01' AS dwh_create_date FROM erp_loc_a101
