-- The rows that the dated files write to an empty zone, as text.
WITH offered AS (
    SELECT 'customers' AS table_name, load_date, [customer_id] AS matched,
           [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state] AS unmatched
    FROM ${customer_records}
    UNION ALL
    SELECT 'shop_orders', load_date,
           [order_id, customer_id, order_purchase_timestamp::VARCHAR, order_approved_at::VARCHAR,
            order_delivered_customer_date::VARCHAR, order_estimated_delivery_date::VARCHAR],
           [order_delivered_carrier_date::VARCHAR]
    FROM ${order_records}
    WHERE order_status = 'delivered'
    UNION ALL
    SELECT 'order_items', load_date,
           [order_id, order_item_id::VARCHAR, product_id, seller_id, shipping_limit_date::VARCHAR,
            price::VARCHAR, freight_value::VARCHAR],
           []
    FROM ${line_records}
    UNION ALL
    SELECT 'order_payments', load_date,
           [order_id, payment_sequential::VARCHAR, payment_type, payment_installments::VARCHAR, payment_value::VARCHAR],
           []
    FROM ${payment_records}
    UNION ALL
    SELECT 'order_reviews', load_date,
           [review_id, order_id, review_score::VARCHAR, review_comment_title,
            review_creation_date::VARCHAR, review_answer_timestamp::VARCHAR],
           [review_comment_message]
    FROM ${review_records}
)
SELECT table_name, load_date, list_concat(matched, unmatched) AS content
FROM offered
QUALIFY load_date = min(load_date) OVER (PARTITION BY table_name, matched)
UNION ALL
SELECT 'products', load_date, [product_id, product_weight_g::VARCHAR, category] FROM ${dated_catalogues}
UNION ALL
SELECT 'sellers', load_date, [seller_id, seller_zip_code_prefix, seller_city, seller_state] FROM ${seller_records}
