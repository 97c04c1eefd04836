SELECT order_id,
       review_id,
       review_score,
       order_delivered_customer_date AS delivered_at,
       review_answer_timestamp AS answered_at
FROM ${delivered_orders}
JOIN order_reviews USING (order_id)
WHERE answered_at BETWEEN delivered_at AND delivered_at + INTERVAL 168 HOUR
