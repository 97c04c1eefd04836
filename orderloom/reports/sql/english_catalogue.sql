SELECT product_id, product_category_name_english AS category
FROM products
JOIN category_translation ON product_category = product_category_name
