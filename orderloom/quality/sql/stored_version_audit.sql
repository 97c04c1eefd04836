SELECT 'shop_orders' AS table_name, coalesce(sum(stored), 0)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (versions > 1) AS changed_keys, coalesce(sum(stored - versions), 0)::BIGINT AS repeated_rows
FROM (
    SELECT count(*) AS stored, count(DISTINCT fact) AS versions
    FROM ${incremental_orders} fact
    GROUP BY order_id
)
UNION ALL
SELECT 'order_items' AS table_name, coalesce(sum(stored), 0)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (versions > 1) AS changed_keys, coalesce(sum(stored - versions), 0)::BIGINT AS repeated_rows
FROM (
    SELECT count(*) AS stored, count(DISTINCT fact) AS versions
    FROM ${incremental_order_items} fact
    GROUP BY order_id, order_item_id
)
UNION ALL
SELECT 'order_payments' AS table_name, coalesce(sum(stored), 0)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (versions > 1) AS changed_keys, coalesce(sum(stored - versions), 0)::BIGINT AS repeated_rows
FROM (
    SELECT count(*) AS stored, count(DISTINCT fact) AS versions
    FROM ${incremental_order_payments} fact
    GROUP BY order_id, payment_sequential
)
UNION ALL
SELECT 'order_reviews' AS table_name, coalesce(sum(stored), 0)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (versions > 1) AS changed_keys, coalesce(sum(stored - versions), 0)::BIGINT AS repeated_rows
FROM (
    SELECT count(*) AS stored, count(DISTINCT fact) AS versions
    FROM ${incremental_order_reviews} fact
    GROUP BY review_id, order_id
)
