WITH resent AS (SELECT * FROM silver_sales_text_dates WHERE sls_ord_num <> '')
SELECT * FROM silver_sales ANTI JOIN resent USING (sls_ord_num) UNION ALL SELECT * FROM resent
