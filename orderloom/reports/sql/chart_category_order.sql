SELECT (row_number() OVER (ORDER BY total_sales DESC NULLS LAST, category))::INTEGER AS position, *
FROM (SELECT coalesce(category, '') AS category, total_sales::DOUBLE AS total_sales FROM ${category_sales_with_others})
ORDER BY position
