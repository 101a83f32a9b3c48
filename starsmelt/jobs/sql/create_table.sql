SELECT * FROM retype_sales_money
