WITH RECURSIVE sightings AS (
    SELECT DISTINCT customer_id, customer_unique_id
    FROM (SELECT * FROM ${curate_customers} UNION ALL BY NAME SELECT * FROM ${customer_records})
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_unique_id, b.customer_unique_id AS neighbour
    FROM sightings a
    JOIN sightings b USING (customer_id)
), reached (customer_unique_id, origin) AS (
    SELECT DISTINCT customer_unique_id, customer_unique_id FROM sightings
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_unique_id) WHERE origin < neighbour
)
SELECT customer_unique_id, min(origin) AS identity_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_unique_id
