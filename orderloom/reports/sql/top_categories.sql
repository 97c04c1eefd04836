SELECT (row_number() OVER (ORDER BY total_sales DESC NULLS LAST, category NULLS LAST))::INTEGER AS position, category
FROM ${category_sales_ranked}
QUALIFY position <= 5
ORDER BY position
