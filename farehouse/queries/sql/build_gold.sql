SELECT table_name, total_rows,
    CASE WHEN table_name LIKE '%route%' THEN (SELECT coalesce(sum(trip_count), 0) FROM routes WHERE trip_count >= 10)
         WHEN table_name NOT LIKE '%hourly%' THEN (SELECT count(*) FROM clean) END::BIGINT AS total_trips,
    if(table_name LIKE '%route%', NULL, (SELECT coalesce(sum(total_amount), 0) FROM clean))::DECIMAL(20, 2)
        AS total_revenue
FROM table_sizes
WHERE built_by = 5
