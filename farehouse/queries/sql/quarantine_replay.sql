SELECT vendor_id, pickup_datetime, dropoff_datetime, pulocation_id, dolocation_id, passenger_count,
    trip_distance::DECIMAL(10, 2) AS trip_distance, payment_type_label, fare_amount::DECIMAL(10, 2) AS fare_amount,
    tip_amount::DECIMAL(10, 2) AS tip_amount, total_amount::DECIMAL(10, 2) AS total_amount, pickup_date,
    trip_duration_minutes::DECIMAL(10, 2) AS trip_duration_minutes
FROM sound_trips
WHERE source = 'raw' AND NOT valid AND pickup_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'
