SELECT * FROM crm_cust_delta
