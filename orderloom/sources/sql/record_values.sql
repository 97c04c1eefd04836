-- Every batch record with its cells read as each type. A cell that is no value of a type is null in that list.
SELECT *,
       [CASE WHEN regexp_full_match(cell, '-?[0-9]+') THEN TRY_CAST(cell AS INTEGER) END FOR cell IN cells] AS ints,
       [CASE WHEN regexp_full_match(cell, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(cell AS DECIMAL(10, 2)) END
        FOR cell IN cells] AS amounts,
       [CASE WHEN length(cell) = 19 THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S') END FOR cell IN cells] AS times
FROM ${record_cells}
