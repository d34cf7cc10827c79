SELECT *, (total_trips * 100000 // sum(total_trips) OVER (PARTITION BY pickup_borough) * 0.001)::DECIMAL(5, 2)
    AS percentage_of_origin
FROM (
    SELECT coalesce(p.borough, 'Unknown') AS pickup_borough, coalesce(d.borough, 'Unknown') AS dropoff_borough,
        count(*) AS total_trips, sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
        ((sum(trip_duration_minutes) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(10, 2) AS avg_duration
    FROM clean LEFT JOIN zones p ON p.location_id = pulocation_id LEFT JOIN zones d ON d.location_id = dolocation_id
    GROUP BY ALL
)
