SELECT 'customers' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${curate_customers})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'shop_orders' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${curate_orders})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'order_items' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${curate_order_items})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'order_payments' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${curate_order_payments})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'order_reviews' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${curate_order_reviews})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'products' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${curate_products})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'sellers' AS table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${curate_sellers})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
