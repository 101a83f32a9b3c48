SELECT * FROM silver_sales UNION ALL SELECT * FROM silver_sales_text_dates
