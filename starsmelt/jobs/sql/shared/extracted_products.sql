SELECT layout, f[1].as_bigint AS prd_id, f[2].as_text AS prd_key, f[3].as_text AS prd_nm, f[4].as_int AS prd_cost,
    f[5].as_text AS prd_line, f[6].as_date::TIMESTAMP AS prd_start_dt, f[7].as_date::TIMESTAMP AS prd_end_dt
FROM extract_fields WHERE extract_name = 'crm_prd_info'
