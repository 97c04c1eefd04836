WITH counted AS ${orders_per_day},
     calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counted),
     days AS (SELECT day, coalesce(orders, 0) AS orders FROM calendar LEFT JOIN counted USING (day))
SELECT day,
       orders,
       avg(orders) OVER (ORDER BY day ROWS 6 PRECEDING) AS avg_7_days,
       (sum(orders) OVER (ORDER BY day))::BIGINT AS running_orders
FROM days
