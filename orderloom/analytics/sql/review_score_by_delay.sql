SELECT (order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE)::INTEGER AS delay_days,
       count(DISTINCT order_id) AS order_count,
       count(review_score) AS review_count,
       avg(review_score) AS avg_review_score,
       avg((review_score <= 2)::INTEGER) AS low_share
FROM ${delivered_orders}
LEFT JOIN (SELECT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5) USING (order_id)
WHERE delay_days IS NOT NULL
GROUP BY ALL
