SELECT nullif(order_id, '') AS order_id,
       order_item_id,
       nullif(product_id, '') AS product_id,
       nullif(seller_id, '') AS seller_id,
       shipping_limit_date,
       price,
       freight_value,
       ((price + freight_value)::DECIMAL(22, 2) * order_item_id)::DECIMAL(22, 2) AS total_price
FROM order_items
