SELECT * EXCLUDE order_count
FROM ${city_totals}
WHERE order_count >= 911
ORDER BY carrier_days + deliver_days + delay_days NULLS FIRST, customer_city NULLS LAST
