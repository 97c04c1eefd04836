SELECT (SELECT count(DISTINCT product_id) FROM ${refresh_products}) AS number_of_products,
       count(DISTINCT customer_unique_id) AS number_of_customers,
       (SELECT count(DISTINCT review_id) FROM ${incremental_order_reviews}) AS number_of_reviews,
       count(DISTINCT customer_id) AS number_of_orders
FROM ${incremental_customers}
