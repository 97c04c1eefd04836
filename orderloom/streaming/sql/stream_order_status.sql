SELECT order_id,
       first(order_status ORDER BY load_date DESC, record_id DESC) AS order_status,
       min(load_date) AS first_seen,
       max(load_date) AS last_seen,
       min(load_date) FILTER (order_status = 'delivered') AS delivered_seen,
       count(*) AS record_count
FROM ${order_records}
WHERE order_id IS NOT NULL
GROUP BY order_id
