SELECT * REPLACE (raw_order_number AS sls_ord_num, raw_product_number AS sls_prd_key)
FROM repaired_sales_lines WHERE NOT in_delta
