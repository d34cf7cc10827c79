SELECT date_trunc('month', pickup_date)::DATE AS period_start, pickup_hour AS hour_slot,
    (count(*) * 1000 // count(DISTINCT pickup_date) * 0.001)::DECIMAL(10, 2) AS avg_trips,
    list_max(map_values(histogram(pickup_date)))::BIGINT AS max_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue
FROM reissued
WHERE pickup_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'
GROUP BY ALL
