SELECT * FROM silver_customers_all_rows WHERE cst_create_date IS NOT NULL
