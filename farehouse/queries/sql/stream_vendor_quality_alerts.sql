SELECT pickup_date + to_hours(hour(tpep_pickup_datetime) // 6 * 6) AS window_start, vendor_id, count(*) AS total_trips,
    count(*) FILTER (NOT valid) AS rejected_trips,
    count(*) FILTER (passenger_count < 1 OR total_amount < 0) AS high_severity_trips,
    rejected_trips >= 5 AND 5 * rejected_trips >= total_trips AS alert
FROM judged
WHERE source = 'raw' AND pickup_date IS NOT NULL
GROUP BY window_start, vendor_id
