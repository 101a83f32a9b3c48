WITH crm AS (SELECT cst_key AS cid, count(*) AS n FROM silver_customers GROUP BY ALL),
people AS (SELECT cid, count(*) AS n FROM silver_demographics GROUP BY ALL),
places AS (SELECT cid, count(*) AS n FROM silver_locations GROUP BY ALL)
SELECT cid AS customer_number, coalesce(crm.n, 0) AS crm_rows, coalesce(people.n, 0) AS demographic_rows,
    coalesce(places.n, 0) AS location_rows,
    crm_rows >= 1 AND (demographic_rows > 1 OR location_rows > 1) AS multiplies_customer
FROM crm FULL JOIN people USING (cid) FULL JOIN places USING (cid)
WHERE cid <> '' AND NOT (crm_rows = 1 AND demographic_rows = 1 AND location_rows = 1)
