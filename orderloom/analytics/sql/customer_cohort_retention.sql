WITH active AS (
    SELECT cohort_month, date_diff('month', cohort_month, year_month)::INTEGER AS months_later,
           count(DISTINCT customer_unique_id) AS active_customers
    FROM (SELECT *, min(year_month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM ${purchases})
    GROUP BY ALL
)
SELECT *,
       first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_later) AS cohort_size,
       active_customers / cohort_size AS retention
FROM active
