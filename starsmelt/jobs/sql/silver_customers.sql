SELECT COLUMNS('^cst_'), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM ranked_customer_records WHERE NOT in_delta AND delivery_rank = 1
