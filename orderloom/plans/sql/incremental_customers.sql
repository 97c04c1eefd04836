-- A row is stored if no matching row came on an earlier date.
SELECT * EXCLUDE load_date
FROM (
    SELECT DATE '0001-01-01' AS load_date, * FROM ${curate_customers}
    UNION ALL
    SELECT * EXCLUDE record_id FROM ${customer_records}
)
QUALIFY load_date = min(load_date) OVER (
    PARTITION BY customer_id
)
