SELECT customer_unique_id,
       date_diff(
           'day', max(order_purchase_timestamp)::DATE, (max(max(order_purchase_timestamp)) OVER ())::DATE
       )::INTEGER AS recency_days,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(price), 0) AS spend
FROM ${purchases}
LEFT JOIN order_items USING (order_id)
GROUP BY customer_unique_id
