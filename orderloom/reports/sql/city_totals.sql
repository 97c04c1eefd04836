SELECT customer_city,
       count(order_id) AS order_count,
       avg(order_delivered_carrier_date::DATE - order_purchase_timestamp::DATE) AS carrier_days,
       avg(order_delivered_customer_date::DATE - order_delivered_carrier_date::DATE) AS deliver_days,
       avg(order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE) AS delay_days
FROM ${delivered_orders}
JOIN customers USING (customer_id)
GROUP BY ALL
