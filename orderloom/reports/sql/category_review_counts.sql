SELECT category, count(review_score) AS total_reviews
FROM order_reviews
JOIN order_items USING (order_id)
JOIN ${english_catalogue} USING (product_id)
WHERE category IS NOT NULL
GROUP BY ALL
ORDER BY total_reviews DESC, category
LIMIT 10
