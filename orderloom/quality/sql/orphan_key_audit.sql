SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_orphan) AS orphan_rows, count(DISTINCT id) FILTER (is_orphan) AS orphan_values
FROM (SELECT customer_id AS id, customer_id NOT IN (SELECT customer_id FROM customers) AS is_orphan FROM shop_orders)
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_orphan) AS orphan_rows, count(DISTINCT id) FILTER (is_orphan) AS orphan_values
FROM (SELECT order_id AS id, order_id NOT IN (SELECT order_id FROM shop_orders) AS is_orphan FROM order_items)
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_orphan) AS orphan_rows, count(DISTINCT id) FILTER (is_orphan) AS orphan_values
FROM (SELECT order_id AS id, order_id NOT IN (SELECT order_id FROM shop_orders) AS is_orphan FROM order_payments)
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_orphan) AS orphan_rows, count(DISTINCT id) FILTER (is_orphan) AS orphan_values
FROM (SELECT order_id AS id, order_id NOT IN (SELECT order_id FROM shop_orders) AS is_orphan FROM order_reviews)
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_orphan) AS orphan_rows, count(DISTINCT id) FILTER (is_orphan) AS orphan_values
FROM (SELECT product_id AS id, product_id NOT IN (SELECT product_id FROM products) AS is_orphan FROM order_items)
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (is_orphan) AS orphan_rows, count(DISTINCT id) FILTER (is_orphan) AS orphan_values
FROM (SELECT seller_id AS id, seller_id NOT IN (SELECT seller_id FROM sellers) AS is_orphan FROM order_items)
