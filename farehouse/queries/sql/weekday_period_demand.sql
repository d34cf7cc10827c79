SELECT pickup_day_name, time_period, is_weekend, count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    -- January 2026 has five Thursdays, Fridays and Saturdays.
    (count(*) * 1000 // if(trim(pickup_day_name) IN ('Thursday', 'Friday', 'Saturday'), 5, 4) * 0.001)::DECIMAL(20, 2)
        AS trips_per_day,
    ((sum(trip_distance) * 6000000)::HUGEINT // nullif(sum(trip_duration_minutes) * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(20, 2) AS avg_speed_mph
FROM clean
GROUP BY pickup_day_name, time_period, is_weekend
