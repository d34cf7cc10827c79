SELECT file_id, declared_rows, count(t.file_id) AS actual_rows, actual_rows - declared_rows AS difference,
    CASE WHEN file_name IS NULL THEN 'unregistered'
         ELSE coalesce(['short', 'match', 'excess'][sign(difference) + 2], 'undeclared') END AS status
FROM late_files FULL JOIN late_trips t USING (file_id)
GROUP BY file_id, declared_rows, file_name
