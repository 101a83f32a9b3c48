SELECT * FROM crm_sales_details WHERE NOT EXISTS (FROM crm_cust_info WHERE cst_id = sls_cust_id)
