SELECT *, ((price + freight_value)::DECIMAL(22, 2) * order_item_id)::DECIMAL(22, 2) AS total_price
FROM ${line_records}
