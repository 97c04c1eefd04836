SELECT product_a,
       product_b,
       shared_orders,
       shared_orders * (SELECT count(DISTINCT order_id) FROM ${basket_contents}) / (baskets_a * baskets_b) AS lift
FROM ${product_pairs}
