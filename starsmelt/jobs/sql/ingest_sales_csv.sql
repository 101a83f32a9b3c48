SELECT f[1].as_text AS sls_ord_num, f[2].as_text AS sls_prd_key, f[3].as_bigint AS sls_cust_id,
    f[4].as_int AS sls_order_dt, f[5].as_int AS sls_ship_dt, f[6].as_int AS sls_due_dt,
    f[7].as_money AS sls_sales, f[8].as_int AS sls_quantity, f[9].as_money AS sls_price
FROM extract_fields WHERE layout = 'csv' AND extract_name = 'crm_sales_details'
