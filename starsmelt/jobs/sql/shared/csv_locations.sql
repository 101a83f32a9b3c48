SELECT f[1].as_text AS cid, f[2].as_text AS cntry
FROM extract_fields WHERE layout = 'csv' AND extract_name = 'erp_loc_a101'
