-- with ingest_products_tsv as crm_prd_info
-- with tsv_categories as erp_px_cat_g1v2
SELECT * FROM dim_products
