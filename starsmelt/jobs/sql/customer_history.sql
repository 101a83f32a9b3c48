WITH days AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM ranked_customer_records WHERE day_rank = 1 AND cst_create_date IS NOT NULL
), starts AS (
    SELECT * FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER by_day)::INTEGER AS version_no,
    cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
    cst_create_date AS valid_from, lead(cst_create_date) OVER by_day - 1 AS valid_to
FROM starts WINDOW by_day AS (PARTITION BY cst_id ORDER BY cst_create_date)
