SELECT * REPLACE (prd_start_dt::DATE AS prd_start_dt), raw.prd_start_dt AS raw_prd_start_dt FROM crm_prd_info AS raw
