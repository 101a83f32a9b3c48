SELECT * FROM crm_cust_info WHERE cst_create_date IS NOT NULL
