SELECT *, TIMESTAMP '2025-01-01' AS dwh_create_date FROM erp_loc_a101
