SELECT coalesce(run_date, pickup_date) AS load_date, source = 'daily' AS reloaded, count(*) AS total_rows,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_amount,
    coalesce(sum(passenger_count), 0)::BIGINT AS total_passengers
FROM judged j
WHERE source = 'daily' OR source = 'raw' AND NOT EXISTS (FROM daily_trips d WHERE d.run_date = j.pickup_date)
GROUP BY ALL
