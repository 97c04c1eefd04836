WITH ranking AS ${category_sales_ranked}
SELECT category, total_sales, false AS is_rest FROM ranking WHERE rank <= 15
UNION ALL
SELECT 'Others', sum(total_sales), true FROM ranking WHERE rank > 15
