SELECT record_id,
       load_date,
       cells[1] AS order_id,
       cells[2] AS customer_id,
       cells[3] AS order_status,
       times[4] AS order_purchase_timestamp,
       times[5] AS order_approved_at,
       times[6] AS order_delivered_carrier_date,
       times[7] AS order_delivered_customer_date,
       times[8] AS order_estimated_delivery_date
FROM ${record_values}
WHERE table_name = 'shop_orders'
