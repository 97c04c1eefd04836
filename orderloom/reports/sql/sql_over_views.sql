SELECT customer_state,
       count(*) AS orders,
       coalesce(sum((SELECT sum(price) FROM order_items l WHERE l.order_id = o.order_id)), 0) AS item_sales,
       coalesce(sum((SELECT sum(payment_value) FROM order_payments p WHERE p.order_id = o.order_id)), 0) AS paid,
       sum((SELECT count(*) FROM order_reviews r WHERE r.order_id = o.order_id))::BIGINT AS reviews
FROM ${curate_orders} o
JOIN ${curate_customers} USING (customer_id)
GROUP BY customer_state
