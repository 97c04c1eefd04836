SELECT nullif(order_id, '') AS order_id,
       nullif(customer_id, '') AS customer_id,
       order_status,
       order_purchase_timestamp,
       order_approved_at AS order_approved_timestamp,
       order_delivered_carrier_date,
       order_delivered_customer_date,
       order_estimated_delivery_date
FROM ${delivered_orders}
