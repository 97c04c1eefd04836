SELECT record_id,
       load_date,
       cells[1] AS product_category_name,
       cells[2] AS product_category_name_english
FROM ${record_values}
WHERE table_name = 'category_translation'
