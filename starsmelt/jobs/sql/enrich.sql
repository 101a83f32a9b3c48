SELECT products.* EXCLUDE (dwh_create_date), cat, subcat, maintenance
FROM silver_products AS products LEFT JOIN silver_categories ON id = cat_id
