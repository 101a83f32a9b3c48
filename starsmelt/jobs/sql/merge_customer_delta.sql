SELECT COLUMNS('^cst_'),
    CASE WHEN in_delta THEN TIMESTAMP '2025-04-01' ELSE TIMESTAMP '2025-01-01' END AS dwh_create_date,
    CASE
        WHEN NOT in_delta THEN 'kept'
        WHEN count(*) OVER (PARTITION BY cst_id) = 1 THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM ranked_customer_records WHERE delivery_rank = 1
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, in_delta) = 1
