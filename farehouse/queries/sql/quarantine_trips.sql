SELECT issue_type, severity, 'Row violates business rules' AS description,
    '{' || concat_ws(',',
        '"vendor_id":' || coalesce(vendor_id::VARCHAR, 'null'),
        '"tpep_pickup_datetime":' || coalesce(strftime(tpep_pickup_datetime, '"%Y-%m-%dT%H:%M:%S.%f"'), 'null'),
        '"tpep_dropoff_datetime":' || coalesce(strftime(tpep_dropoff_datetime, '"%Y-%m-%dT%H:%M:%S.%f"'), 'null'),
        '"passenger_count":' || coalesce(passenger_count::VARCHAR, 'null'),
        '"trip_distance":' || coalesce(trip_distance::VARCHAR, 'null'),
        '"ratecode_id":' || coalesce(ratecode_id::VARCHAR, 'null'),
        '"store_and_fwd_flag":' || coalesce(to_json(store_and_fwd_flag)::VARCHAR, 'null'),
        '"pu_location_id":' || coalesce(pu_location_id::VARCHAR, 'null'),
        '"do_location_id":' || coalesce(do_location_id::VARCHAR, 'null'),
        '"payment_type":' || coalesce(payment_type::VARCHAR, 'null'),
        '"fare_amount":' || coalesce(fare_amount::VARCHAR, 'null'),
        '"extra":' || coalesce(extra::VARCHAR, 'null'),
        '"mta_tax":' || coalesce(mta_tax::VARCHAR, 'null'),
        '"tip_amount":' || coalesce(tip_amount::VARCHAR, 'null'),
        '"tolls_amount":' || coalesce(tolls_amount::VARCHAR, 'null'),
        '"improvement_surcharge":' || coalesce(improvement_surcharge::VARCHAR, 'null'),
        '"total_amount":' || coalesce(total_amount::VARCHAR, 'null'),
        '"congestion_surcharge":' || coalesce(congestion_surcharge::VARCHAR, 'null'),
        '"airport_fee":' || coalesce(airport_fee::VARCHAR, 'null'),
        '"cbd_congestion_fee":' || coalesce(cbd_congestion_fee::VARCHAR, 'null')) || '}' AS raw_data
FROM rejected
WHERE source = 'raw'
