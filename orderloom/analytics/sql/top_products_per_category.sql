SELECT product_category,
       (row_number() OVER (PARTITION BY product_category ORDER BY sum(price) DESC, product_id))::INTEGER AS position,
       product_id,
       sum(price) AS total_sales,
       count(*) AS line_count
FROM order_items
JOIN products USING (product_id)
WHERE price IS NOT NULL AND product_category IS NOT NULL
GROUP BY product_category, product_id
QUALIFY position <= 3
