WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY product_id) AS share
    FROM (
        SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour,
               shared_orders AS weight
        FROM ${product_pairs}
    )
), scores (step, product_id, neighbours, even_share, score) AS (
    SELECT 0, product_id, count(*), 1 / count(*) OVER (), 1 / count(*) OVER () FROM links GROUP BY product_id
    UNION ALL
    SELECT step + 1, neighbour, count(*), even_share, 0.15 * even_share + 0.85 * sum(score * share)
    FROM scores
    JOIN links USING (product_id)
    WHERE step < 20
    GROUP BY step, neighbour, even_share
)
SELECT product_id, neighbours, score FROM scores WHERE step = 20
