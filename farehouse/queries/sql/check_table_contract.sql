WITH trips AS (SELECT * REPLACE (trip_distance::DECIMAL(12, 2) AS trip_distance) FROM uploads WHERE loadable),
counts AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(tpep_pickup_datetime) AS "not_null pickup_datetime",
        count(*) - count(tpep_dropoff_datetime) AS "not_null dropoff_datetime",
        count(*) - count(pu_location_id) AS "not_null pulocation_id",
        count(*) - count(do_location_id) AS "not_null dolocation_id",
        count(*) - count(COLUMNS('^(fare|total)_amount$')) AS 'not_null \0',
        count(*) FILTER (passenger_count < 1) AS "positive passenger_count",
        count(if(COLUMNS('^(trip_distance|fare_amount|total_amount)$') < 0, 1, NULL)) AS 'non_negative \0',
        count(*) FILTER (hour(tpep_pickup_datetime) > 23) AS "in_range pickup_hour",
        count(*) FILTER (length(store_and_fwd_flag) > 1) AS "max_length store_and_fwd_flag",
        count(if(abs(COLUMNS('^(trip_distance|.*_amount|extra|mta_tax|.*_surcharge|airport_fee)$')) >= 100000000,
                 1, NULL)) AS 'fits_decimal \0'
    FROM trips
)
SELECT split_part(name, ' ', 1) AS rule_name, split_part(name, ' ', 2) AS column_name, rows_checked, violations,
    violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE rows_checked) INTO NAME name VALUE violations)
