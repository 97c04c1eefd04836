SELECT upper(replace(category, 'ß', 'ss')) AS category, total_sales
FROM ${leaders_and_rest}
ORDER BY is_rest, total_sales DESC NULLS LAST, 1 NULLS LAST
