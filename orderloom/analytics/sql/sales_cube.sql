SELECT grouping(customer_state, product_category, year_month)::INTEGER AS rolled_up,
       customer_state,
       product_category,
       year_month,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       sum(price) AS total_sales
FROM order_items
JOIN (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS year_month FROM ${delivered_orders}
) USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
GROUP BY CUBE (customer_state, product_category, year_month)
HAVING count(*) > 0
