SELECT 'orders_per_day' AS report, position::INTEGER AS position,
       day::VARCHAR AS label, measure, value::DOUBLE AS value
FROM (SELECT row_number() OVER () AS position, * FROM ${orders_per_day})
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, day))))
UNION ALL
SELECT 'orders_per_city' AS report, position::INTEGER AS position,
       customer_city::VARCHAR AS label, measure, value::DOUBLE AS value
FROM (SELECT row_number() OVER () AS position, * FROM ${orders_per_city})
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, customer_city))))
UNION ALL
SELECT 'category_wise_sales' AS report, position::INTEGER AS position,
       category::VARCHAR AS label, measure, value::DOUBLE AS value
FROM (SELECT row_number() OVER () AS position, * FROM ${category_sales_with_others_upper})
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, category))))
UNION ALL
SELECT 'product_category_sales_by_month' AS report, position::INTEGER AS position,
       year_month::VARCHAR AS label, measure, value::DOUBLE AS value
FROM (SELECT row_number() OVER () AS position, * FROM ${category_sales_by_month})
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, year_month))))
UNION ALL
SELECT 'city_by_delivery_time_stats' AS report, position::INTEGER AS position,
       customer_city::VARCHAR AS label, measure, value::DOUBLE AS value
FROM (SELECT row_number() OVER () AS position, * FROM ${city_approval_stats})
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, customer_city))))
