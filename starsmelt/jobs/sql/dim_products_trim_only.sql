-- with unscrubbed_products as silver_products
-- with erp_px_cat_g1v2 as silver_categories
SELECT * RENAME (maintenance_required AS maintenance) FROM dim_products
