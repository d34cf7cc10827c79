SELECT pickup_zone_id, dropoff_zone_id, n AS trip_count, minutes[(n + 9) // 10] AS p10_minutes,
    minutes[(n + 1) // 2] AS median_minutes, minutes[(9 * n + 9) // 10] AS p90_minutes,
    len(list_filter(minutes, lambda taken: taken > 2 * minutes[(n + 1) // 2])) AS slow_trips
FROM (
    SELECT pulocation_id AS pickup_zone_id, dolocation_id AS dropoff_zone_id, count(*) AS n,
        list_sort(list(trip_duration_minutes::DECIMAL(10, 2))) AS minutes
    FROM clean
    GROUP BY ALL
)
WHERE n >= 10
