SELECT year_month,
       sum(total_sales) FILTER (category LIKE 'health_%') AS health_beauty,
       sum(total_sales) FILTER (category LIKE 'watches_%') AS watches_gifts,
       sum(total_sales) FILTER (category LIKE 'bed_bath_table') AS bed_bath_table,
       sum(total_sales) FILTER (category LIKE 'sports_leisure') AS sports_leisure,
       sum(total_sales) FILTER (category LIKE 'computer_%') AS computer_accessories
FROM ${leaders_by_month}
GROUP BY year_month
ORDER BY year_month
