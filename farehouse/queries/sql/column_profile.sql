SELECT column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
    count(DISTINCT cell) AS distinct_values,
    min(TRY_CAST(cell AS DECIMAL(22, 3))) FILTER (column_name NOT SIMILAR TO '.*(datetime|flag)') AS min_number,
    max(TRY_CAST(cell AS DECIMAL(22, 3))) FILTER (column_name NOT SIMILAR TO '.*(datetime|flag)') AS max_number,
    min(TRY_CAST(cell AS TIMESTAMP)) FILTER (column_name LIKE '%datetime') AS min_time,
    max(TRY_CAST(cell AS TIMESTAMP)) FILTER (column_name LIKE '%datetime') AS max_time
FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
