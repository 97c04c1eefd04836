SELECT record_id,
       load_date,
       cells[1] AS product_id,
       cells[2] AS product_category,
       ints[3] AS product_name_length,
       ints[4] AS product_description_length,
       ints[5] AS product_photos_qty,
       ints[6] AS product_weight_g,
       ints[7] AS product_length_cm,
       ints[8] AS product_height_cm,
       ints[9] AS product_width_cm
FROM ${record_values}
WHERE table_name = 'products'
