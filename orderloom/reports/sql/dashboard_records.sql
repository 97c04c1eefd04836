SELECT 'orders_per_day' AS report, (row_number() OVER ())::INTEGER AS position,
       to_json(cells)::VARCHAR AS record
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ${orders_per_day}) cells
UNION ALL
SELECT 'order_per_city' AS report, (row_number() OVER ())::INTEGER AS position,
       to_json(cells)::VARCHAR AS record
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ${orders_per_city}) cells
UNION ALL
SELECT 'categorywise_total_sales' AS report, (row_number() OVER ())::INTEGER AS position,
       to_json(cells)::VARCHAR AS record
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ${category_sales_with_others}) cells
UNION ALL
SELECT 'product_category_sales_by_month' AS report, (row_number() OVER ())::INTEGER AS position,
       to_json(cells)::VARCHAR AS record
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ${category_sales_by_month}) cells
UNION ALL
SELECT 'city_by_delivery_time_stats' AS report, (row_number() OVER ())::INTEGER AS position,
       to_json(cells)::VARCHAR AS record
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (
    SELECT customer_city, COLUMNS('_days$')::VARCHAR::DECIMAL(38, 6) FROM ${city_delivery_stats}
)) cells
