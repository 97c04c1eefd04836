SELECT nullif(product_id, '') AS product_id,
       product_category,
       product_name_length AS product_name_lenght,
       product_description_length AS product_description_lenght,
       product_weight_g,
       product_category_name,
       nullif(product_category_name_english, '') AS product_category_name_english
FROM products
JOIN category_translation ON product_category = product_category_name AND product_category <> ''
