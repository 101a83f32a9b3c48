WITH listed AS (SELECT id AS category_id, count(*) AS n FROM silver_categories GROUP BY ALL),
used AS (SELECT cat_id AS category_id, count(*) AS n FROM silver_products WHERE prd_end_dt IS NULL GROUP BY ALL)
SELECT category_id, coalesce(listed.n, 0) AS category_rows, coalesce(used.n, 0) AS product_rows,
    CASE
        WHEN listed.n IS NULL THEN 'unlisted'
        WHEN listed.n > 1 THEN 'repeated'
        WHEN used.n IS NULL THEN 'unused'
        ELSE 'ok'
    END AS status
FROM listed FULL JOIN used USING (category_id) WHERE category_id IS NOT NULL
