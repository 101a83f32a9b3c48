SELECT row_number() OVER (ORDER BY cst_create_date) AS sort_position, cst_create_date
FROM purge_undated_customers ORDER BY sort_position
