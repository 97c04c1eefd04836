WITH judged AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS year_month,
           count(*) OVER (PARTITION BY year_month) AS month_orders,
           order_status = 'delivered' AS is_delivered,
           strip_accents(lower(trim(order_status))) IS NOT DISTINCT FROM 'delivered' AS means_delivered,
           [
               ('misspelt_delivered', 'order_status',
                means_delivered AND NOT is_delivered),
               ('received_but_not_delivered', 'order_status',
                NOT means_delivered AND order_delivered_customer_date IS NOT NULL),
               ('missing_time', 'order_purchase_timestamp',
                is_delivered AND order_purchase_timestamp IS NULL),
               ('missing_time', 'order_approved_at',
                is_delivered AND order_approved_at IS NULL),
               ('missing_time', 'order_delivered_carrier_date',
                is_delivered AND order_delivered_carrier_date IS NULL),
               ('missing_time', 'order_delivered_customer_date',
                is_delivered AND order_delivered_customer_date IS NULL),
               ('missing_time', 'order_estimated_delivery_date',
                is_delivered AND order_estimated_delivery_date IS NULL),
               ('before_previous_step', 'order_approved_at',
                order_approved_at < order_purchase_timestamp),
               ('before_previous_step', 'order_delivered_carrier_date',
                order_delivered_carrier_date < order_approved_at),
               ('before_previous_step', 'order_delivered_customer_date',
                order_delivered_customer_date < order_delivered_carrier_date)
           ]::STRUCT(finding VARCHAR, column_name VARCHAR, applies BOOLEAN)[] AS checks
    FROM shop_orders
)
SELECT year_month, finding, column_name, count(*) AS orders, month_orders
FROM (SELECT year_month, month_orders, unnest(checks, recursive := true) FROM judged)
WHERE applies
GROUP BY ALL
