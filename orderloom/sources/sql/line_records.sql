SELECT record_id,
       load_date,
       cells[1] AS order_id,
       ints[2] AS order_item_id,
       cells[3] AS product_id,
       cells[4] AS seller_id,
       times[5] AS shipping_limit_date,
       amounts[6] AS price,
       amounts[7] AS freight_value
FROM ${record_values}
WHERE table_name = 'order_items'
