SELECT * EXCLUDE (dwh_create_date),
    (SELECT min(prd_start_dt) FROM silver_products WHERE prd_key = sls_prd_key) AS launch_date
FROM silver_sales WHERE sls_order_dt < launch_date
