SELECT *, violations = 0 AS passed FROM (
    SELECT unnest([1, 3, 4]) AS check_no, 'silver.taxi_trips_cleaned' AS table_name,
        unnest(['not_empty', 'total_amount_non_negative', 'trip_distance_non_negative']) AS check_name,
        count(*) AS rows_checked,
        unnest([(count(*) = 0)::BIGINT, count(*) FILTER (total_amount < 0), count(*) FILTER (trip_distance < 0)])
            AS violations
    FROM clean
    UNION ALL
    SELECT unnest([2, 5]), 'silver.taxi_zones', unnest(['not_empty', 'location_id_unique']), count(*),
        unnest([(count(*) = 0)::BIGINT, count(DISTINCT location_id) FILTER (copies > 1)])
    FROM (SELECT location_id, count(*) OVER (PARTITION BY location_id) AS copies FROM zones)
)
