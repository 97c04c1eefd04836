WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM ${product_pairs}
    WHERE 10 * shared_orders >= greatest(baskets_a, baskets_b)
), reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM ${basket_contents}
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
