SELECT load_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*) AS record_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (is_new) AS new_orders
FROM (
    SELECT *,
           load_date = min(load_date) OVER (PARTITION BY order_id)
               AND order_id NOT IN (SELECT order_id FROM shop_orders) AS is_new
    FROM ${order_records}
    WHERE order_id IS NOT NULL
)
GROUP BY ALL
