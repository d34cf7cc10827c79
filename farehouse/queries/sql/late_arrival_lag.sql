SELECT *, (sum(total_trips) OVER (PARTITION BY vendor_id ORDER BY lag_days) * 100000
           // sum(total_trips) OVER (PARTITION BY vendor_id) * 0.001)::DECIMAL(5, 2) AS cumulative_percentage
FROM (
    SELECT vendor_id, (received_at::DATE - pickup_date)::INTEGER AS lag_days, count(*) AS total_trips,
        sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM accepted_trips
    GROUP BY ALL
)
