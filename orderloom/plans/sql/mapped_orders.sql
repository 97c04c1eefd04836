WITH named AS (
    SELECT *, string_split(header_line, ',') AS names FROM ${record_values} WHERE table_name = 'shop_orders'
)
SELECT load_date,
       cells[list_position(names, 'order_id')] AS order_id,
       cells[list_position(names, 'customer_id')] AS customer_id,
       cells[list_position(names, 'order_status')] AS order_status,
       times[list_position(names, 'order_purchase_timestamp')] AS order_purchase_timestamp,
       times[list_position(names, 'order_approved_at')] AS order_approved_timestamp,
       times[list_position(names, 'order_delivered_carrier_date')] AS order_delivered_carrier_date,
       times[list_position(names, 'order_delivered_customer_date')] AS order_delivered_customer_date,
       times[list_position(names, 'order_estimated_delivery_date')] AS order_estimated_delivery_date
FROM named
WHERE order_status = 'delivered'
  AND list_has_all(names, [
      'order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
      'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'
  ])
