SELECT vendor_id, payment_type,
    array_to_string(list_where(['passenger_count', 'trip_distance', 'fare_amount', 'total_amount'],
        [passenger_count IS NULL, trip_distance IS NULL, fare_amount IS NULL, total_amount IS NULL]), ',')
        AS missing_fields,
    count(*) AS dropped_trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS lost_revenue
FROM judged
WHERE source = 'raw' AND valid IS NULL
GROUP BY ALL
