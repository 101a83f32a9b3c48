SELECT grouping(order_year, country, category)::INTEGER AS subtotal_level, order_year, country, category,
    count(*) AS line_count, count(DISTINCT order_number) AS order_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM load_gold)
GROUP BY CUBE (order_year, country, category) HAVING count(*) > 0
