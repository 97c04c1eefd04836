WITH sold AS ${leaders_by_month},
     months AS (SELECT generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH) FROM sold),
     calendar AS (SELECT category, unnest((FROM months))::DATE AS year_month FROM (SELECT DISTINCT category FROM sold)),
     filled AS (
         SELECT category, year_month, coalesce(total_sales, 0) AS total_sales
         FROM calendar
         LEFT JOIN sold USING (category, year_month)
     )
SELECT *,
       sum(total_sales) OVER in_time AS running_sales,
       (100 * total_sales)::DOUBLE / nullif(100 * lag(total_sales) OVER in_time, 0)::DOUBLE AS growth_factor
FROM filled
WINDOW in_time AS (PARTITION BY category ORDER BY year_month)
