-- with ingest_sales_csv as crm_sales_details
SELECT * EXCLUDE (dwh_create_date) FROM silver_sales
