-- A row is stored if no matching row came on an earlier date.
SELECT *
FROM (
    SELECT DATE '0001-01-01' AS load_date, * FROM ${loaded_lines}
    UNION ALL
    SELECT * EXCLUDE record_id FROM ${priced_line_records}
)
QUALIFY load_date = min(load_date) OVER (
    PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
)
