-- Every pair within a frequent set is frequent itself, so sets only grow along such pairs.
WITH RECURSIVE contained(basket, items) AS (
    SELECT basket, [item] FROM basket_items
    UNION ALL
    SELECT basket, list_append(items, item)
    FROM contained JOIN basket_items USING (basket)
    JOIN report_product_pairs ON product_a = items[-1] AND product_b = item AND baskets_both >= 10
    WHERE len(items) < 5
)
SELECT array_to_string(items, '|') AS product_set, len(items)::INTEGER AS set_size, count(*) AS basket_count
FROM contained WHERE len(items) > 1 GROUP BY items HAVING count(*) >= 10
