WITH joined AS (
    SELECT product_number AS prd_key, count(*) AS duplicate_count FROM dim_products GROUP BY ALL HAVING count(*) > 1
)
SELECT *, (
    SELECT count(*) FROM silver_products AS p WHERE prd_end_dt IS NULL AND p.prd_key IS NOT DISTINCT FROM joined.prd_key
) AS current_rows
FROM joined
