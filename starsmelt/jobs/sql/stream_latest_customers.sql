SELECT COLUMNS('^cst_'), count(*) OVER (PARTITION BY cst_id) AS records_seen
FROM ranked_customer_records QUALIFY overall_rank = min(overall_rank) OVER (PARTITION BY cst_id)
