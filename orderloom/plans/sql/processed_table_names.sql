SELECT unnest([
    'customers', 'shop_orders', 'order_items', 'order_payments', 'order_reviews', 'products', 'sellers'
]) AS table_name
