WITH extract_sizes AS (
    SELECT run_date AS day, count(*) AS extract_rows, bool_and(loadable) AS loads
    FROM typed WHERE source = 'daily' GROUP BY run_date
),
starts AS (
    SELECT *, coalesce(list(day) FILTER (loads) OVER (ORDER BY day), []) AS reloaded,
        (SELECT status = 'SUCCESS' FROM run_stages WHERE stage_no = 1) AS month_loaded
    FROM extract_sizes
),
held AS (
    SELECT day, judged.*, sound AND pickup_date BETWEEN '2026-01-01' AND greatest(day, DATE '2026-01-31') AS kept
    FROM starts JOIN judged
        ON source = 'daily' AND list_contains(reloaded, run_date)
        OR source = 'raw' AND month_loaded AND NOT coalesce(list_contains(reloaded, pickup_date), false)
),
layers AS (
    SELECT day, count(*) AS bronze_rows, count(*) FILTER (kept) AS clean_rows,
        count(tpep_dropoff_datetime - tpep_pickup_datetime) < count(*) AS untimed,
        count(*) FILTER (kept AND (
            pu_location_id NOT IN (SELECT location_id FROM zones)
            OR do_location_id NOT IN (SELECT location_id FROM zones)
            OR length(store_and_fwd_flag) > 1
            OR greatest(round(trip_distance, 2), epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60, fare_amount,
                        abs(extra), abs(mta_tax), abs(tip_amount), abs(tolls_amount), abs(improvement_surcharge),
                        total_amount, abs(congestion_surcharge), abs(airport_fee)) >= 100000000)) AS misfit_rows,
        count(DISTINCT pickup_date) FILTER (kept) + count(DISTINCT hour(tpep_pickup_datetime)) FILTER (kept)
            + count(DISTINCT if(payment_type BETWEEN 1 AND 6, payment_type, 0)) FILTER (kept)
            + (SELECT count(*) FROM zones) AS other_mart_rows
    FROM held GROUP BY day
),
busy_routes AS (
    SELECT day, count(*) AS route_rows
    FROM (SELECT day FROM held WHERE kept GROUP BY day, pu_location_id, do_location_id HAVING count(*) >= 10)
    GROUP BY day
),
stages AS (
    SELECT day, extract_rows, unnest([1, 2, 3, 4, 5, 6]) AS stage_no,
        unnest(['bronze_load', 'bronze_validation', 'silver_transform', 'silver_validation', 'gold_build',
                'gold_validation']) AS stage,
        unnest([NOT loads, untimed OR NOT month_loaded OR NOT EXISTS (FROM zones),
                misfit_rows > 0 OR EXISTS (
                    FROM zones WHERE length(zone) > 100 OR greatest(length(borough), length(service_zone)) > 50),
                clean_rows = 0, false, route_rows IS NULL]) AS fails,
        [bronze_rows, clean_rows, other_mart_rows + coalesce(route_rows, 0)] AS layer_rows
    FROM starts LEFT JOIN layers USING (day) LEFT JOIN busy_routes USING (day)
)
SELECT day AS run_date, stage_no, run_id, stage, if(fails, 'FAILED', 'SUCCESS') AS status,
    if(fails, 0, layer_rows[(stage_no + 1) // 2]) AS rows_affected,
    if(stage_no = 1 AND NOT fails, extract_rows, NULL) AS source_rows, source_rows AS loaded_rows
FROM stages JOIN run_ids ON run_name = 'daily__' || day
QUALIFY stage_no <= coalesce(min(stage_no) FILTER (fails) OVER (PARTITION BY day), 6)
