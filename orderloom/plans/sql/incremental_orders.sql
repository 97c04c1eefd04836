-- A row is stored if no matching row came on an earlier date.
SELECT * EXCLUDE load_date
FROM (
    SELECT DATE '0001-01-01' AS load_date, * FROM ${loaded_orders}
    UNION ALL
    SELECT * EXCLUDE record_id FROM ${order_records} WHERE order_status = 'delivered'
)
QUALIFY load_date = min(load_date) OVER (
    PARTITION BY order_id, customer_id, order_purchase_timestamp, order_approved_timestamp,
                 order_delivered_customer_date, order_estimated_delivery_date
)
