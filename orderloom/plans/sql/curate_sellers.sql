SELECT nullif(seller_id, '') AS seller_id,
       seller_zip_code_prefix::VARCHAR AS seller_zip_code_prefix,
       nullif(seller_city, '') AS seller_city,
       nullif(seller_state, '') AS seller_state
FROM sellers
