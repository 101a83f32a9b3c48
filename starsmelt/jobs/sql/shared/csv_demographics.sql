SELECT f[1].as_text AS cid, f[2].as_date AS bdate, f[3].as_text AS gen
FROM extract_fields WHERE layout = 'csv' AND extract_name = 'erp_cust_az12'
