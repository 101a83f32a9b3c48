-- with silver_sales_text_dates as silver_sales
SELECT * FROM fact_sales
