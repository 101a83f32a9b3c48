SELECT replace(prd_key[1:5], '-', '_') AS cat_id, * REPLACE (
    prd_key[7:] AS prd_key,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))], 'n/a'
    ) AS prd_line,
    prd_start_dt::DATE AS prd_start_dt
)
FROM close_versions
