SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS year_month
FROM ${delivered_orders}
JOIN customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
