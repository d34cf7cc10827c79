SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pulocation_id,
    coalesce(borough, 'Unknown') AS borough, count(*) AS total_trips, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM clean
)
LEFT JOIN zones ON location_id = pulocation_id
GROUP BY ALL
