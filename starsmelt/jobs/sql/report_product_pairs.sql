WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_items
), pairs AS (
    SELECT a.item AS product_a, b.item AS product_b, count(*) AS baskets_both,
        a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.item < b.item GROUP BY ALL
)
SELECT *, baskets_both / baskets_a AS confidence,
    baskets_both * (SELECT count(DISTINCT basket) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM pairs WHERE baskets_both >= 5
