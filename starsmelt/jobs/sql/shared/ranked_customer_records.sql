-- Both deliveries' records, cleaned, with their rank by raw values within a delivery, overall and within a day.
WITH records AS (
    SELECT *, false AS in_delta FROM crm_cust_info UNION ALL SELECT *, true FROM crm_cust_delta
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY
        cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
        cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST
    ) AS overall_rank
    FROM records WHERE cst_id IS NOT NULL
)
SELECT cst_id,
    trim(regexp_replace(cst_key, '[\r\n]', '', 'g'), ' ') AS cst_key,
    trim(regexp_replace(cst_firstname, '[\r\n]', '', 'g'), ' ') AS cst_firstname,
    trim(regexp_replace(cst_lastname, '[\r\n]', '', 'g'), ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a') AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date, in_delta, overall_rank,
    row_number() OVER (PARTITION BY cst_id, in_delta ORDER BY overall_rank) AS delivery_rank,
    row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY overall_rank) AS day_rank
FROM ranked
