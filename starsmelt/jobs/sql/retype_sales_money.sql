SELECT * REPLACE (round(sls_sales)::INTEGER AS sls_sales, round(sls_price)::INTEGER AS sls_price)
FROM crm_sales_details
