SELECT * FROM (VALUES
    ('crm_cust_info', 7), ('crm_prd_info', 7), ('crm_sales_details', 9),
    ('erp_cust_az12', 3), ('erp_loc_a101', 2), ('erp_px_cat_g1v2', 4)
) AS widths(extract_name, width)
