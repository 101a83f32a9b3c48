WITH RECURSIVE links AS (
    SELECT DISTINCT a.cst_id AS here, b.cst_id AS there
    FROM silver_customers_all_rows AS a JOIN silver_customers_all_rows AS b USING (cst_key) WHERE cst_key <> ''
), reachable(cst_id, other) AS (
    SELECT cst_id, cst_id FROM silver_customers_all_rows
    UNION SELECT cst_id, there FROM reachable JOIN links ON here = other
)
SELECT cst_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reachable GROUP BY ALL
