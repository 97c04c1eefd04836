SELECT (SELECT count(DISTINCT product_id) FROM ${english_catalogue}) AS number_of_products,
       count(DISTINCT customer_unique_id) AS number_of_customers,
       (SELECT count(DISTINCT review_id) FROM order_reviews) AS number_of_reviews,
       count(DISTINCT customer_id) AS number_of_orders
FROM customers
