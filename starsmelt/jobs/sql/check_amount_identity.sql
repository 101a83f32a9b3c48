SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM judged_sales_lines WHERE inconsistent ORDER BY ALL NULLS FIRST
