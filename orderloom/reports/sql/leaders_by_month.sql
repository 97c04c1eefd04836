SELECT category,
       date_trunc('month', order_purchase_timestamp)::DATE AS year_month,
       sum((price + freight_value)::DECIMAL(22, 2) * order_item_id) AS total_sales
FROM order_items
JOIN ${delivered_orders} USING (order_id)
JOIN ${english_catalogue} USING (product_id)
WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01' AND category IN (SELECT category FROM ${top_categories})
GROUP BY ALL
