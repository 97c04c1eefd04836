-- One row per record and declared column of its table.
SELECT record_id,
       load_date,
       table_name,
       position,
       column_name,
       is_key,
       cells[position] AS cell,
       len(cells) AS cell_count,
       required AND cell IS NULL AS is_missing,
       cell IS NOT NULL AND CASE kind WHEN 'int' THEN ints[position] IS NULL
                                      WHEN 'money' THEN amounts[position] IS NULL
                                      WHEN 'time' THEN times[position] IS NULL END AS is_malformed,
       length(cell) > max_length AS is_too_long
FROM ${record_values}
JOIN ${declared_columns} USING (table_name)
