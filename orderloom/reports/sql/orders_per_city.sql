SELECT customer_city, order_count FROM ${city_totals} ORDER BY order_count DESC, customer_city NULLS LAST LIMIT 10
