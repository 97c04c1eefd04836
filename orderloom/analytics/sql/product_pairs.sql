WITH contents AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM ${basket_contents})
SELECT a.product_id AS product_a, b.product_id AS product_b, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) AS shared_orders
FROM contents a
JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 2
