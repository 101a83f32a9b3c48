SELECT COLUMNS('^sls_'), TIMESTAMP '2025-04-01' AS dwh_create_date FROM repaired_sales_lines WHERE in_delta
