WITH observations AS (
    SELECT *, [customer_zip_code_prefix, customer_city, customer_state] AS address
    FROM (SELECT * FROM ${curate_customers} UNION ALL BY NAME SELECT * FROM ${customer_records})
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY record_id DESC) = 1
), moves AS (
    SELECT *
    FROM observations
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY load_date NULLS FIRST)
)
SELECT customer_id,
       (row_number() OVER in_time)::INTEGER AS version,
       customer_zip_code_prefix,
       customer_city,
       customer_state,
       load_date AS valid_from,
       lead(load_date) OVER in_time AS valid_to
FROM moves
WINDOW in_time AS (PARTITION BY customer_id ORDER BY load_date NULLS FIRST)
