WITH faults AS (
    SELECT record_id,
           any_value(cell_count) <> count(*) AS miscounted,
           arg_min(column_name, position) FILTER (is_missing) AS missing,
           arg_min(column_name, position) FILTER (is_malformed) AS malformed,
           arg_min(column_name, position) FILTER (is_too_long) AS too_long
    FROM ${judged_cells}
    GROUP BY record_id
)
SELECT record_id,
       load_date,
       table_name,
       CASE WHEN miscounted IS NULL THEN 'unknown_table'
            WHEN miscounted THEN 'cell_count'
            WHEN missing IS NOT NULL THEN 'missing_required'
            WHEN malformed IS NOT NULL THEN 'malformed_value'
            WHEN too_long IS NOT NULL THEN 'too_long' END AS reason,
       CASE WHEN NOT miscounted THEN coalesce(missing, malformed, too_long) END AS column_name
FROM batch_records
LEFT JOIN faults USING (record_id)
WHERE reason IS NOT NULL
