SELECT category, count(*) AS line_count, sum(price) AS total_sales
FROM order_items
JOIN ${english_catalogue} USING (product_id)
GROUP BY ALL
