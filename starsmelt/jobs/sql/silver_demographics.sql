SELECT cid, CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate, gen, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM demographics_with_any_birthdate
