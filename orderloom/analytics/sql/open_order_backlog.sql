SELECT customer_state,
       day,
       count(*) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE < day) AS overdue_orders
FROM (
    SELECT customer_state,
           order_estimated_delivery_date,
           unnest(
               range(order_purchase_timestamp::DATE, order_delivered_customer_date::DATE, INTERVAL 1 DAY)
           )::DATE AS day
    FROM ${purchases}
)
GROUP BY ALL
