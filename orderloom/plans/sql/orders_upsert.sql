SELECT * EXCLUDE record_id
FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM ${order_records} WHERE order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC NULLS LAST, record_id DESC) = 1
