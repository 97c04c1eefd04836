SELECT record_id,
       load_date,
       cells[1] AS seller_id,
       cells[2] AS seller_zip_code_prefix,
       cells[3] AS seller_city,
       cells[4] AS seller_state
FROM ${record_values}
WHERE table_name = 'sellers'
