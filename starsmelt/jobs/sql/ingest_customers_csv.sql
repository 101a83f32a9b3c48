SELECT f[1].as_bigint AS cst_id, f[2].as_text AS cst_key, f[3].as_text AS cst_firstname,
    f[4].as_text AS cst_lastname, f[5].as_text AS cst_marital_status, f[6].as_text AS cst_gndr,
    f[7].as_date AS cst_create_date
FROM extract_fields WHERE layout = 'csv' AND extract_name = 'crm_cust_info'
