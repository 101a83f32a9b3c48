WITH flagged AS (
    SELECT *,
        NOT EXISTS (FROM dim_customers AS c WHERE c.customer_key = f.customer_key) AS missing_customer,
        NOT EXISTS (FROM dim_products AS p WHERE p.product_key = f.product_key) AS missing_product
    FROM fact_sales AS f
)
SELECT * FROM flagged WHERE missing_customer OR missing_product
