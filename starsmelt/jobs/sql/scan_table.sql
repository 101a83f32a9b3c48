SELECT prd_id, prd_key, prd_cost FROM crm_prd_info
