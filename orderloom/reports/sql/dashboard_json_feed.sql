-- The stored tables stand in for the source tables that the reports are stated on.
WITH stored_orders AS ${loaded_orders},
     stored_customers AS ${curate_customers},
     stored_lines AS ${loaded_lines},
     stored_products AS (SELECT *, coalesce('#' || category, '') AS product_category FROM ${curate_products})
SELECT *
FROM (
    WITH shop_orders AS (SELECT *, order_approved_timestamp AS order_approved_at FROM stored_orders),
         customers AS (FROM stored_customers),
         order_items AS (FROM stored_lines),
         products AS (SELECT product_id, product_category FROM stored_products),
         category_translation (product_category_name, product_category_name_english) AS (
             SELECT DISTINCT product_category, category FROM stored_products
         )
    FROM ${dashboard_records}
)
