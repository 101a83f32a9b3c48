SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS item
FROM silver_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
