SELECT product_category,
       (SELECT count(*) FROM category_translation WHERE product_category_name = product_category) AS translations,
       product_count,
       line_count,
       item_sales
FROM (
    SELECT product_category, count(DISTINCT product_id) AS product_count, count(order_id) AS line_count,
           coalesce(sum(price), 0) AS item_sales
    FROM products
    LEFT JOIN order_items USING (product_id)
    GROUP BY ALL
)
WHERE translations <> 1
