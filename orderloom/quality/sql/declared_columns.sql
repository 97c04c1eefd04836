SELECT *
FROM (VALUES
    ('customers', 1, 'customer_id', 'text', 255, true, true),
    ('customers', 2, 'customer_unique_id', 'text', 255, true, false),
    ('customers', 3, 'customer_zip_code_prefix', 'text', NULL, false, false),
    ('customers', 4, 'customer_city', 'text', 255, false, false),
    ('customers', 5, 'customer_state', 'text', 2, false, false),
    ('shop_orders', 1, 'order_id', 'text', 255, true, true),
    ('shop_orders', 2, 'customer_id', 'text', 255, true, false),
    ('shop_orders', 3, 'order_status', 'text', 100, false, false),
    ('shop_orders', 4, 'order_purchase_timestamp', 'time', NULL, false, false),
    ('shop_orders', 5, 'order_approved_at', 'time', NULL, false, false),
    ('shop_orders', 6, 'order_delivered_carrier_date', 'time', NULL, false, false),
    ('shop_orders', 7, 'order_delivered_customer_date', 'time', NULL, false, false),
    ('shop_orders', 8, 'order_estimated_delivery_date', 'time', NULL, false, false),
    ('order_items', 1, 'order_id', 'text', 50, true, false),
    ('order_items', 2, 'order_item_id', 'int', NULL, false, false),
    ('order_items', 3, 'product_id', 'text', 50, false, false),
    ('order_items', 4, 'seller_id', 'text', 50, false, false),
    ('order_items', 5, 'shipping_limit_date', 'time', NULL, false, false),
    ('order_items', 6, 'price', 'money', NULL, false, false),
    ('order_items', 7, 'freight_value', 'money', NULL, false, false),
    ('order_payments', 1, 'order_id', 'text', 50, true, false),
    ('order_payments', 2, 'payment_sequential', 'int', NULL, false, false),
    ('order_payments', 3, 'payment_type', 'text', 20, false, false),
    ('order_payments', 4, 'payment_installments', 'int', NULL, false, false),
    ('order_payments', 5, 'payment_value', 'money', NULL, false, false),
    ('order_reviews', 1, 'review_id', 'text', 50, true, false),
    ('order_reviews', 2, 'order_id', 'text', 50, true, false),
    ('order_reviews', 3, 'review_score', 'int', NULL, false, false),
    ('order_reviews', 4, 'review_comment_title', 'text', NULL, false, false),
    ('order_reviews', 5, 'review_comment_message', 'text', NULL, false, false),
    ('order_reviews', 6, 'review_creation_date', 'time', NULL, false, false),
    ('order_reviews', 7, 'review_answer_timestamp', 'time', NULL, false, false),
    ('products', 1, 'product_id', 'text', 255, true, true),
    ('products', 2, 'product_category', 'text', 150, false, false),
    ('products', 3, 'product_name_length', 'int', NULL, false, false),
    ('products', 4, 'product_description_length', 'int', NULL, false, false),
    ('products', 5, 'product_photos_qty', 'int', NULL, false, false),
    ('products', 6, 'product_weight_g', 'int', NULL, false, false),
    ('products', 7, 'product_length_cm', 'int', NULL, false, false),
    ('products', 8, 'product_height_cm', 'int', NULL, false, false),
    ('products', 9, 'product_width_cm', 'int', NULL, false, false),
    ('sellers', 1, 'seller_id', 'text', 50, true, false),
    ('sellers', 2, 'seller_zip_code_prefix', 'text', NULL, false, false),
    ('sellers', 3, 'seller_city', 'text', 100, false, false),
    ('sellers', 4, 'seller_state', 'text', 2, false, false),
    ('category_translation', 1, 'product_category_name', 'text', 100, false, false),
    ('category_translation', 2, 'product_category_name_english', 'text', 100, false, false)
) declared (table_name, position, column_name, kind, max_length, required, is_key)
