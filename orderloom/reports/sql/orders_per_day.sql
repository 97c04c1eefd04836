SELECT order_purchase_timestamp::DATE AS day, count(*) AS orders
FROM ${delivered_orders}
GROUP BY ALL
ORDER BY day NULLS FIRST
