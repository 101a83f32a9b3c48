-- with csv_dated_customers as crm_cust_info
-- with csv_products as crm_prd_info
-- with ingest_sales_csv as crm_sales_details
-- with csv_demographics as erp_cust_az12
-- with csv_locations as erp_loc_a101
-- with csv_categories as erp_px_cat_g1v2
SELECT * FROM fact_sales
