SELECT layout, f[1].as_text AS id, f[2].as_text AS cat, f[3].as_text AS subcat, f[4].as_text AS maintenance
FROM extract_fields WHERE extract_name = 'erp_px_cat_g1v2'
