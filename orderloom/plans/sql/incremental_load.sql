WITH files AS (
    SELECT load_date, table_name, count(*) AS rows_read
    FROM batch_records
    WHERE table_name <> 'products' OR load_date IN (SELECT load_date FROM ${catalogue_dates})
    GROUP BY ALL
), written AS (
    SELECT load_date, table_name, count(*) AS rows_written FROM ${batch_rows_written} GROUP BY ALL
), steps AS (
    SELECT load_date, table_name, table_name IN ('products', 'sellers') AS is_catalogue,
           coalesce(rows_read, 0) AS rows_read, coalesce(rows_written, 0) AS rows_written
    FROM (
        SELECT load_date, unnest((SELECT list(table_name) FROM ${processed_table_names})) AS table_name
        FROM (SELECT DISTINCT load_date FROM batch_records)
    )
    LEFT JOIN files USING (load_date, table_name)
    LEFT JOIN written USING (load_date, table_name)
)
SELECT load_date,
       table_name,
       CASE WHEN rows_read = 0 THEN 'skipped'
            WHEN is_catalogue THEN 'replaced'
            WHEN sum(rows_read) OVER so_far = rows_read THEN 'first_load'
            ELSE 'appended' END AS action,
       rows_read,
       rows_written,
       CASE WHEN is_catalogue THEN coalesce(arg_max(rows_written, load_date) FILTER (rows_read > 0) OVER so_far, 0)
            ELSE sum(rows_written) OVER so_far END::BIGINT AS rows_after
FROM steps
WINDOW so_far AS (PARTITION BY table_name ORDER BY load_date)
