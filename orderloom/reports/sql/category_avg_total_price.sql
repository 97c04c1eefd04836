SELECT product_category, avg(price + freight_value)::DOUBLE AS avg_total_price
FROM order_items
JOIN products USING (product_id)
WHERE product_category IS NOT NULL
GROUP BY ALL
ORDER BY avg_total_price DESC NULLS LAST, product_category
LIMIT 10
