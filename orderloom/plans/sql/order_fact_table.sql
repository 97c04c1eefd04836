SELECT order_id,
       order_status,
       order_purchase_timestamp::DATE AS purchase_date,
       customer_unique_id,
       customer_city,
       customer_state,
       (SELECT count(*) FROM order_items l WHERE l.order_id = o.order_id) AS line_count,
       (SELECT coalesce(sum(price), 0) FROM order_items l WHERE l.order_id = o.order_id) AS item_sales,
       (SELECT coalesce(sum(freight_value), 0) FROM order_items l WHERE l.order_id = o.order_id) AS freight,
       (SELECT coalesce(sum(payment_value), 0) FROM order_payments p WHERE p.order_id = o.order_id) AS paid,
       (SELECT first(review_score ORDER BY review_answer_timestamp DESC NULLS LAST, review_score)
        FROM order_reviews r
        WHERE r.order_id = o.order_id AND review_score IS NOT NULL) AS review_score,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS delivery_days
FROM shop_orders o
LEFT JOIN customers USING (customer_id)
