WITH mix AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS year_month,
           payment_type,
           count(*) AS payment_count,
           count(DISTINCT order_id) AS order_count,
           coalesce(sum(payment_value), 0) AS paid,
           avg(payment_installments) AS avg_installments
    FROM order_payments
    JOIN ${delivered_orders} USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE avg_installments,
       (100 * paid)::DOUBLE / nullif(100 * sum(paid) OVER (PARTITION BY year_month), 0)::DOUBLE AS month_share,
       avg_installments
FROM mix
