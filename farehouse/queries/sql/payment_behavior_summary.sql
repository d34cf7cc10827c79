SELECT payment_type_label, count(*) AS total_trips, sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    (coalesce((sum(tip_amount) * 1000)::HUGEINT // count(tip_amount), 0) * 0.001)::DECIMAL(10, 2) AS avg_tip,
    (count(*) * 100000 // sum(count(*)) OVER () * 0.001)::DECIMAL(5, 2) AS percentage_of_total
FROM clean
GROUP BY payment_type_label
