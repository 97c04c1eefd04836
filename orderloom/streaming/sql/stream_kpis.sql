SELECT count(DISTINCT customer_unique_id) AS number_of_customers,
       count(DISTINCT customer_id) AS number_of_orders,
       (SELECT count(DISTINCT review_id) FROM ${review_records}) AS number_of_reviews
FROM ${customer_records}
