SELECT pickup_hour AS hour_slot, (count(*) * 1000 // count(DISTINCT pickup_date) * 0.001)::DECIMAL(10, 2) AS avg_trips,
    list_max(map_values(histogram(pickup_date)))::BIGINT AS max_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue
FROM clean
GROUP BY ALL
