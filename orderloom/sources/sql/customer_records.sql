SELECT record_id,
       load_date,
       cells[1] AS customer_id,
       cells[2] AS customer_unique_id,
       cells[3] AS customer_zip_code_prefix,
       cells[4] AS customer_city,
       cells[5] AS customer_state
FROM ${record_values}
WHERE table_name = 'customers'
