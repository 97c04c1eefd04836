SELECT category, sum(price) AS total_sales, rank() OVER (ORDER BY sum(price) DESC NULLS LAST) AS rank
FROM order_items
JOIN ${english_catalogue} USING (product_id)
GROUP BY category
