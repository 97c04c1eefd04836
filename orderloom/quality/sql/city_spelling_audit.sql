SELECT strip_accents(lower(trim(regexp_replace(customer_city, '\s+', ' ', 'g')))) AS plain_name,
       customer_city,
       customer_state,
       count(*) AS order_count,
       count(DISTINCT customer_city) OVER (PARTITION BY plain_name) > 1 AS is_split,
       count(DISTINCT customer_state) OVER (PARTITION BY customer_city) > 1 AS is_merged
FROM ${delivered_orders}
JOIN customers USING (customer_id)
WHERE customer_city IS NOT NULL
GROUP BY customer_city, customer_state
QUALIFY is_split OR is_merged
