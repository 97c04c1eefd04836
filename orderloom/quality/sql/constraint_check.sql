SELECT *
FROM (
    SELECT load_date,
           table_name,
           column_name,
           count(*) FILTER (is_missing) AS not_null,
           count(*) FILTER (is_too_long) AS too_long,
           count(cell) FILTER (is_key) - count(DISTINCT cell) FILTER (is_key) AS repeated_key
    FROM ${judged_cells}
    GROUP BY ALL
)
UNPIVOT (violations FOR rule IN (not_null, too_long, repeated_key))
WHERE violations > 0
