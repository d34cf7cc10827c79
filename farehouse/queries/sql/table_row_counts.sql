SELECT table_name, total_rows FROM table_sizes WHERE built_by = 1
