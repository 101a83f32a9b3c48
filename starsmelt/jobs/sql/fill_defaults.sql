SELECT * REPLACE (coalesce(prd_cost, 0) AS prd_cost), raw.prd_cost AS raw_prd_cost FROM crm_prd_info AS raw
