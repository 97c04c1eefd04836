WITH shipments AS (
    SELECT seller_id, order_id, sum(price) AS sales,
           any_value(order_delivered_carrier_date) > min(shipping_limit_date) AS is_late
    FROM order_items
    JOIN ${delivered_orders} USING (order_id)
    GROUP BY ALL
), scores AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM shipments
    JOIN order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT seller_id,
       count(order_id) AS order_count,
       coalesce(sum(sales), 0) AS total_sales,
       count(*) FILTER (is_late) AS late_handovers,
       avg_review_score
FROM (SELECT DISTINCT seller_id FROM sellers)
LEFT JOIN shipments USING (seller_id)
LEFT JOIN scores USING (seller_id)
GROUP BY ALL
