SELECT nullif(product_id, '') AS product_id,
       TRY_CAST(product_weight_g AS INTEGER) AS product_weight_g,
       nullif(product_category_name_english, '') AS category
FROM products
JOIN category_translation ON product_category = product_category_name AND product_category <> ''
