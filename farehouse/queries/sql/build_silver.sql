SELECT * REPLACE (
    trip_distance::DECIMAL(10, 2) AS trip_distance, fare_amount::DECIMAL(10, 2) AS fare_amount,
    extra::DECIMAL(10, 2) AS extra, mta_tax::DECIMAL(10, 2) AS mta_tax, tip_amount::DECIMAL(10, 2) AS tip_amount,
    tolls_amount::DECIMAL(10, 2) AS tolls_amount, improvement_surcharge::DECIMAL(10, 2) AS improvement_surcharge,
    total_amount::DECIMAL(10, 2) AS total_amount, congestion_surcharge::DECIMAL(10, 2) AS congestion_surcharge,
    airport_fee::DECIMAL(10, 2) AS airport_fee, trip_duration_minutes::DECIMAL(10, 2) AS trip_duration_minutes)
FROM clean
