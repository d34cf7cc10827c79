SELECT p.borough,
    row_number() OVER (PARTITION BY p.borough ORDER BY r.trip_count DESC, r.pickup_zone_id, r.dropoff_zone_id)::INTEGER
        AS route_rank,
    r.pickup_zone_id, r.dropoff_zone_id, p.zone AS pickup_zone, d.zone AS dropoff_zone, r.trip_count, r.avg_fare,
    coalesce(back.trip_count, 0) AS return_trips
FROM routes r
JOIN zones p ON p.location_id = r.pickup_zone_id
JOIN zones d ON d.location_id = r.dropoff_zone_id
LEFT JOIN routes back ON back.pickup_zone_id = r.dropoff_zone_id AND back.dropoff_zone_id = r.pickup_zone_id
WHERE r.trip_count >= 10
QUALIFY route_rank <= 10
