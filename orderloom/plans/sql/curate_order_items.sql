SELECT * REPLACE (shipping_limit_date::DATE AS shipping_limit_date) FROM ${loaded_lines}
