SELECT location_id, borough, zone, count(pulocation_id) AS total_pickups,
    (SELECT count(*) FROM clean arrival WHERE arrival.dolocation_id = location_id) AS total_dropoffs,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
    (coalesce((sum(fare_amount) * 1000)::HUGEINT // count(fare_amount), 0) * 0.001)::DECIMAL(10, 2) AS avg_fare,
    (coalesce((sum(tip_amount) * 1000)::HUGEINT // count(tip_amount), 0) * 0.001)::DECIMAL(10, 2) AS avg_tip
FROM zones LEFT JOIN clean ON pulocation_id = location_id
GROUP BY location_id, borough, zone
