SELECT prd_id, prd_key, prd_cost, prd_cost IS NOT NULL AS fails_bronze, coalesce(prd_cost, 0) < 0 AS fails_silver
FROM crm_prd_info WHERE coalesce(prd_cost, 0) <= 0
