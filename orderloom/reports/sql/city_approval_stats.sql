SELECT customer_city,
       avg(order_approved_at::DATE - order_purchase_timestamp::DATE) AS approve_days,
       avg(order_delivered_customer_date::DATE - order_approved_at::DATE) AS deliver_days,
       avg(order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE) AS delay_days
FROM ${delivered_orders}
JOIN customers USING (customer_id)
GROUP BY customer_city
HAVING count(order_id) >= 911
ORDER BY approve_days + deliver_days + delay_days NULLS FIRST, customer_city NULLS LAST
