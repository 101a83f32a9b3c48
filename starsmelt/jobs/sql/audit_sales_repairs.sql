SELECT
    CASE
        WHEN raw_amount IS NULL THEN 'missing'
        WHEN raw_amount <= 0 THEN 'not_positive'
        WHEN raw_amount <> sls_quantity * abs(raw_price)::DECIMAL(28, 2) THEN 'mismatch'
        ELSE 'none'
    END AS amount_fault,
    CASE sign(raw_price)
        WHEN 1 THEN 'none' WHEN 0 THEN 'zero' WHEN -1 THEN 'negative' ELSE 'missing'
    END AS price_fault,
    count(*) AS line_count,
    coalesce(sum(raw_amount), 0)::DECIMAL(38, 2) AS raw_amount,
    coalesce(sum(sls_sales), 0)::BIGINT AS repaired_amount,
    count(*) FILTER (inconsistent) AS still_inconsistent
FROM judged_sales_lines GROUP BY 1, 2
