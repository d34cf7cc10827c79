SELECT borough, time_period, payment_type_label, count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    (coalesce((sum(tip_amount) * 1000)::HUGEINT // count(tip_amount), 0) * 0.001)::DECIMAL(10, 2) AS avg_tip,
    count(DISTINCT (pulocation_id, dolocation_id)) AS distinct_routes
FROM (SELECT clean.*, coalesce(borough, 'Unknown') AS borough FROM clean LEFT JOIN zones ON location_id = pulocation_id)
GROUP BY CUBE (borough, time_period, payment_type_label)
HAVING count(*) > 0
