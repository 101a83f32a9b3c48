SELECT prd_id, prd_key, prd_nm, prd_start_dt, prd_end_dt,
    lead(prd_start_dt) OVER versions - INTERVAL 1 DAY AS recomputed_end
FROM crm_prd_info WHERE prd_key IN ('NV-AL-AL-APSW-S', 'WA-OA-OA-APSX-S')
WINDOW versions AS (
    PARTITION BY prd_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_end_dt NULLS FIRST
)
