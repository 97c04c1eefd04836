WITH editions AS (
    SELECT load_date, lag(load_date, 1, DATE '0001-01-01') OVER (ORDER BY load_date) AS previous_date
    FROM (SELECT DISTINCT load_date FROM batch_records WHERE table_name = 'products')
), listings AS (
    SELECT DATE '0001-01-01' AS load_date, * REPLACE (nullif(product_category, '') AS product_category)
    FROM products
    WHERE product_id <> ''
    UNION ALL
    SELECT * EXCLUDE record_id
    FROM ${product_records}
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, load_date ORDER BY record_id DESC) = 1
), was AS (
    SELECT l.* REPLACE (e.load_date AS load_date) FROM listings l JOIN editions e ON l.load_date = e.previous_date
), now AS (
    SELECT * FROM listings WHERE load_date > DATE '0001-01-01'
), compared AS (
    SELECT load_date,
           product_id,
           CASE WHEN was.product_id IS NULL THEN 'added'
                WHEN now.product_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',',
               CASE WHEN was.product_category IS DISTINCT FROM now.product_category
                    THEN 'product_category' END,
               CASE WHEN was.product_name_length IS DISTINCT FROM now.product_name_length
                    THEN 'product_name_length' END,
               CASE WHEN was.product_description_length IS DISTINCT FROM now.product_description_length
                    THEN 'product_description_length' END,
               CASE WHEN was.product_photos_qty IS DISTINCT FROM now.product_photos_qty
                    THEN 'product_photos_qty' END,
               CASE WHEN was.product_weight_g IS DISTINCT FROM now.product_weight_g
                    THEN 'product_weight_g' END,
               CASE WHEN was.product_length_cm IS DISTINCT FROM now.product_length_cm
                    THEN 'product_length_cm' END,
               CASE WHEN was.product_height_cm IS DISTINCT FROM now.product_height_cm
                    THEN 'product_height_cm' END,
               CASE WHEN was.product_width_cm IS DISTINCT FROM now.product_width_cm
                    THEN 'product_width_cm' END
           ) AS differing
    FROM was FULL JOIN now USING (load_date, product_id)
)
SELECT load_date, product_id, change_type, CASE WHEN change_type = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE change_type <> 'changed' OR differing <> ''
