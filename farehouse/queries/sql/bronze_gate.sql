SELECT *, violations = 0 AS passed FROM (
    SELECT if(table_name LIKE '%trips', 1, 2) AS check_no, table_name, 'not_empty' AS check_name,
        total_rows AS rows_checked, (total_rows = 0)::BIGINT AS violations
    FROM table_sizes WHERE built_by = 1
    UNION ALL
    SELECT 3, 'bronze.raw_taxi_trips', 'timestamps_not_null', count(*),
        count(*) - count(tpep_dropoff_datetime - tpep_pickup_datetime)
    FROM bronze
)
