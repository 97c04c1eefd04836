WITH places AS (
    SELECT geolocation_zip_code_prefix AS zip,
           radians(median(geolocation_lat)) AS lat,
           radians(median(geolocation_lng)) AS lng
    FROM geolocation
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY ALL
), shipments AS (
    SELECT order_id, seller_id, coalesce(sum(freight_value), 0) AS freight
    FROM order_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
), measured AS (
    SELECT freight,
           order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days,
           sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2 AS haversine,
           2 * 6371 * asin(sqrt(haversine)) AS km
    FROM shipments
    JOIN ${delivered_orders} USING (order_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN (SELECT seller_id, min(seller_zip_code_prefix) AS seller_zip FROM sellers GROUP BY ALL) USING (seller_id)
    LEFT JOIN places a ON a.zip = seller_zip
    LEFT JOIN places b ON b.zip = customer_zip_code_prefix
)
SELECT (100 * floor(km / 100))::INTEGER AS band_km,
       count(*) AS shipments,
       avg(freight)::DOUBLE AS avg_freight,
       avg(days) AS avg_days
FROM measured
GROUP BY ALL
