WITH cells AS (
    SELECT tpep_pickup_datetime::DATE AS day,
        unnest(['passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'total_amount',
                'vendor_id', 'ratecode_id', 'payment_type', 'pu_location_id', 'do_location_id']) AS column_name,
        unnest([passenger_count::DECIMAL(22, 3), trip_distance, fare_amount, tip_amount, total_amount,
                vendor_id, ratecode_id, payment_type, pu_location_id, do_location_id]) AS value,
        unnest(range(10)) < 5 AS is_measure
    FROM bronze
    WHERE date_trunc('month', tpep_pickup_datetime) = DATE '2026-01-01'
),
counts AS (
    SELECT pickup_date, column_name, is_measure, value,
        count(if(is_measure, value, 0)) FILTER (day = pickup_date) AS own,
        count(if(is_measure, value, 0)) FILTER (day < pickup_date) AS baseline
    FROM (SELECT DISTINCT day AS pickup_date FROM cells) JOIN cells ON day BETWEEN pickup_date - 7 AND pickup_date
    GROUP BY pickup_date, column_name, is_measure, value
),
-- Fractions are compared over the common denominator, in whole numbers.
gaps AS (
    SELECT *, abs(if(is_measure, sum(own) OVER so_far, own) * sum(baseline) OVER whole
                  - if(is_measure, sum(baseline) OVER so_far, baseline) * sum(own) OVER whole) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY pickup_date, column_name), so_far AS (whole ORDER BY value)
)
SELECT pickup_date, column_name, sum(own)::BIGINT AS day_values, sum(baseline)::BIGINT AS baseline_values,
    if(is_measure, 2 * max(gap), sum(gap))::DOUBLE / nullif(2 * sum(own) * sum(baseline), 0)::DOUBLE AS drift
FROM gaps
GROUP BY pickup_date, column_name, is_measure
