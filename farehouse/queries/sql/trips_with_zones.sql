SELECT vendor_id, pickup_datetime, dropoff_datetime, pulocation_id, dolocation_id,
    trip_distance::DECIMAL(10, 2) AS trip_distance, total_amount::DECIMAL(10, 2) AS total_amount,
    p.borough AS pickup_borough, p.zone AS pickup_zone, d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM clean LEFT JOIN zones p ON p.location_id = pulocation_id LEFT JOIN zones d ON d.location_id = dolocation_id
