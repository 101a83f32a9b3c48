WITH ids AS (SELECT cst_id AS customer_id, bool_and(in_delta) AS is_new FROM ranked_customer_records GROUP BY ALL)
SELECT customer_id, row_number() OVER (ORDER BY is_new, customer_id) AS customer_key, is_new,
    row_number() OVER (ORDER BY customer_id) AS renumbered_key
FROM ids
