-- Every batch record with its list of unquoted cells. Empty cells are null.
SELECT *,
       list_transform(
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda cell: nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
       ) AS cells
FROM batch_records
