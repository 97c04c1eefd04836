WITH headers AS (
    SELECT load_date, table_name, string_split(arg_min(header_line, record_id), ',') AS names
    FROM batch_records
    GROUP BY ALL
), header_columns AS (
    SELECT load_date, table_name, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers
)
SELECT load_date,
       table_name,
       position::INTEGER AS position,
       column_name,
       CASE WHEN count(cells[position]) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cells[position], '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cells[position], '-?[0-9]+([.][0-9]+)?')) THEN 'number'
            WHEN count(times[position]) = count(cells[position]) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM header_columns
JOIN ${record_values} USING (load_date, table_name)
GROUP BY load_date, table_name, position, column_name
