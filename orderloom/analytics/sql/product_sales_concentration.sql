WITH sold AS (
    SELECT product_id, sum(price) AS total_sales
    FROM order_items
    WHERE product_id IS NOT NULL AND price > 0
    GROUP BY ALL
), ranking AS (
    SELECT *, row_number() OVER best_first AS position, sum(total_sales) OVER best_first AS so_far,
           sum(total_sales) OVER () AS overall
    FROM sold
    WINDOW best_first AS (ORDER BY total_sales DESC, product_id)
)
SELECT product_id,
       total_sales,
       position,
       (100 * so_far)::DOUBLE / (100 * overall)::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (so_far - total_sales) < 80 * overall THEN 'A'
            WHEN 100 * (so_far - total_sales) < 95 * overall THEN 'B'
            ELSE 'C' END AS sales_class
FROM ranking
