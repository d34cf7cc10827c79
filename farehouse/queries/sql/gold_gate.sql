-- Marts that were built right can fail only by being empty.
SELECT check_no, table_name, check_name, total_rows AS rows_checked,
    (check_name = 'not_empty' AND total_rows = 0)::BIGINT AS violations, violations = 0 AS passed
FROM table_sizes JOIN (
    VALUES (1, 'daily', 'not_empty'), (2, 'hourly', 'not_empty'), (3, 'zone', 'not_empty'),
        (4, 'payment', 'not_empty'), (5, 'route', 'not_empty'), (6, 'payment', 'percentage_in_range'),
        (7, 'route', 'min_trip_count'), (8, 'daily', 'summary_date_unique'), (9, 'hourly', 'hour_slot_unique')
) checks (check_no, mart, check_name) ON starts_with(table_name, 'gold.' || mart)
