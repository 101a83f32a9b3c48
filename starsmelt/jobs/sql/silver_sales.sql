SELECT COLUMNS('^sls_'), TIMESTAMP '2025-01-01' AS dwh_create_date FROM repaired_sales_lines WHERE NOT in_delta
