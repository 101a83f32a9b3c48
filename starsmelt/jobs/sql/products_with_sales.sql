SELECT prd_id, prd_key[7:] AS product_number, prd_nm, prd_start_dt
FROM crm_prd_info WHERE EXISTS (FROM crm_sales_details WHERE sls_prd_key = prd_key[7:])
