WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_category AS category
    FROM order_items
    JOIN products USING (product_id)
    WHERE product_category IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) FROM contents
), held (order_id, members) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM contents
    UNION ALL
    SELECT order_id, list_append(members, category)
    FROM held
    JOIN contents USING (order_id)
    WHERE len(members) = 0 OR category > members[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY members, category) >= greatest(200 * 5, (FROM baskets))
)
SELECT array_to_string(members, '|') AS categories,
       len(members)::INTEGER AS set_size,
       count(*) AS order_count,
       count(*) / (FROM baskets) AS support
FROM held
WHERE len(members) > 0
GROUP BY members
