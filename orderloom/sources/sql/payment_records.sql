SELECT record_id,
       load_date,
       cells[1] AS order_id,
       ints[2] AS payment_sequential,
       cells[3] AS payment_type,
       ints[4] AS payment_installments,
       amounts[5] AS payment_value
FROM ${record_values}
WHERE table_name = 'order_payments'
