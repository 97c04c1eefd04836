SELECT p.load_date, product_id, product_weight_g, product_category_name_english AS category
FROM ${product_records} p
JOIN ${translation_records} t ON p.load_date = t.load_date AND product_category = product_category_name
