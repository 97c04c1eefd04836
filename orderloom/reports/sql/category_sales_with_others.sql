SELECT category, total_sales
FROM ${leaders_and_rest}
GROUP BY category, total_sales
ORDER BY max(is_rest), total_sales DESC NULLS LAST, category NULLS LAST
