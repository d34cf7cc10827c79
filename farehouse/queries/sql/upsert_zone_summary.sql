WITH trips AS (FROM reissued WHERE valid)
SELECT location_id, coalesce(stored.borough, newest.borough) AS borough, coalesce(stored.zone, newest.zone) AS zone,
    count(pulocation_id) AS total_pickups,
    (SELECT count(*) FROM trips arrival WHERE arrival.dolocation_id = location_id) AS total_dropoffs,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
    (coalesce((sum(fare_amount) * 1000)::HUGEINT // count(fare_amount), 0) * 0.001)::DECIMAL(10, 2) AS avg_fare,
    (coalesce((sum(tip_amount) * 1000)::HUGEINT // count(tip_amount), 0) * 0.001)::DECIMAL(10, 2) AS avg_tip,
    if(stored.zone IS NULL, 'inserted', 'updated') AS merge_action
FROM newest_zones newest LEFT JOIN zones stored USING (location_id) LEFT JOIN trips ON pulocation_id = location_id
GROUP BY location_id, stored.borough, stored.zone, newest.borough, newest.zone
