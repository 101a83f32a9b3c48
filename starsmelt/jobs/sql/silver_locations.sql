WITH scrubbed AS (
    SELECT trim(regexp_replace(cid, '[\r\n]', '', 'g'), ' ') AS id,
        coalesce(trim(regexp_replace(cntry, '[\r\n]', '', 'g'), ' '), '') AS name
    FROM erp_loc_a101
)
SELECT replace(id, '-', '') AS cid, coalesce(standard, name) AS cntry, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM scrubbed LEFT JOIN country_aliases ON alias = upper(name)
