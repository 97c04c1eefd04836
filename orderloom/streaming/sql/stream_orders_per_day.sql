SELECT * FROM ${orders_per_day}
