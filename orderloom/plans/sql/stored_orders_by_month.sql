SELECT date_trunc('month', order_purchase_timestamp)::DATE AS year_month,
       count(*) AS row_count,
       count(DISTINCT order_id) AS order_count,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM ${incremental_orders}
GROUP BY ALL
