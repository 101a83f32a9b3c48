WITH typed_columns(extract_name, place, column_name, kind) AS (VALUES
    ('crm_cust_info', 1, 'cst_id', 'bigint'), ('crm_cust_info', 7, 'cst_create_date', 'date'),
    ('crm_prd_info', 1, 'prd_id', 'bigint'), ('crm_prd_info', 4, 'prd_cost', 'int'),
    ('crm_prd_info', 6, 'prd_start_dt', 'date'), ('crm_prd_info', 7, 'prd_end_dt', 'date'),
    ('crm_sales_details', 3, 'sls_cust_id', 'bigint'), ('crm_sales_details', 4, 'sls_order_dt', 'int'),
    ('crm_sales_details', 5, 'sls_ship_dt', 'int'), ('crm_sales_details', 6, 'sls_due_dt', 'int'),
    ('crm_sales_details', 7, 'sls_sales', 'money'), ('crm_sales_details', 8, 'sls_quantity', 'int'),
    ('crm_sales_details', 9, 'sls_price', 'money'), ('erp_cust_az12', 2, 'bdate', 'date')
), unfit AS (
    SELECT file_name, line_no, arg_min(column_name, place) AS first_unfit
    FROM extract_fields JOIN typed_columns USING (extract_name)
    WHERE layout = 'csv' AND f[place].as_text IS NOT NULL AND CASE kind
        WHEN 'int' THEN f[place].as_int IS NULL
        WHEN 'bigint' THEN f[place].as_bigint IS NULL
        WHEN 'money' THEN f[place].as_money IS NULL
        ELSE f[place].as_date IS NULL AND f[place].as_text <> '0000-00-00'
    END
    GROUP BY ALL
)
SELECT file_name, line_no, extract_name,
    CASE WHEN len(f) <> width THEN 'field_count' ELSE 'bad_value' END AS reason,
    CASE WHEN len(f) = width THEN first_unfit END AS column_name,
    line_text
FROM extract_fields JOIN extract_widths USING (extract_name) LEFT JOIN unfit USING (file_name, line_no)
WHERE layout = 'csv' AND (len(f) <> width OR first_unfit IS NOT NULL)
