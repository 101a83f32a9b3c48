SELECT * EXCLUDE (dwh_create_date)
FROM silver_sales WHERE NOT EXISTS (FROM dim_products WHERE product_number = sls_prd_key)
