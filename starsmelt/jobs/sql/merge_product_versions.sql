-- with merged_product_records as crm_prd_info
SELECT * EXCLUDE (dwh_create_date),
    EXISTS (FROM crm_prd_delta AS later WHERE later.prd_id = merged.prd_id) AS from_delta
FROM silver_products AS merged
