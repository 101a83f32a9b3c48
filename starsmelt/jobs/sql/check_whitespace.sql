WITH texts(table_name, column_name, raw_value) AS (
    SELECT 'crm_cust_info', unnest(['cst_key', 'cst_firstname', 'cst_lastname']),
        unnest([cst_key, cst_firstname, cst_lastname])
    FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL SELECT 'erp_px_cat_g1v2', unnest(['cat', 'subcat', 'maintenance']), unnest([cat, subcat, maintenance])
    FROM erp_px_cat_g1v2
)
SELECT * FROM texts WHERE raw_value LIKE ' %' OR raw_value LIKE '% '
