SELECT * FROM ingest_customers_csv WHERE cst_create_date IS NOT NULL
