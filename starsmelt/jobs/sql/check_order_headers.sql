SELECT sls_ord_num, count(*) AS row_count,
    count(DISTINCT sls_cust_id) > 1 AS sls_cust_id_differs, count(DISTINCT sls_order_dt) > 1 AS sls_order_dt_differs
FROM silver_sales WHERE sls_ord_num <> '' GROUP BY ALL HAVING sls_cust_id_differs OR sls_order_dt_differs
