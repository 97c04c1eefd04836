WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS amount FROM order_items GROUP BY ALL
), receipts AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS amount FROM order_payments GROUP BY ALL
)
SELECT order_id,
       coalesce(bills.amount, 0) AS billed,
       coalesce(receipts.amount, 0) AS paid,
       paid - billed AS difference,
       CASE WHEN bills.amount IS NULL THEN 'no_lines'
            WHEN receipts.amount IS NULL THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM bills
FULL JOIN receipts USING (order_id)
WHERE bills.amount IS DISTINCT FROM receipts.amount
