SELECT pulocation_id AS pickup_zone_id, dolocation_id AS dropoff_zone_id, count(*) AS trip_count,
    ((sum(fare_amount) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(10, 2) AS avg_fare,
    ((sum(trip_duration_minutes) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(10, 2) AS avg_duration,
    count(file_id) AS added_trips
FROM (FROM clean UNION ALL BY NAME FROM accepted_trips)
GROUP BY ALL
HAVING trip_count >= 10
