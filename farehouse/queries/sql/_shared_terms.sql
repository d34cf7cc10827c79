-- Terms that the other statements build on. DuckDB binds only those that a statement uses.
--
-- DuckDB divides decimals as doubles. So a mean is written as a whole-number division that cuts it to three places,
-- followed by a cast, which rounds it to two exactly.
WITH trip_files AS NOT MATERIALIZED (
    SELECT 'raw' AS source, NULL::DATE AS run_date, NULL::BIGINT AS file_id, * FROM raw_trips
    UNION ALL
    SELECT 'daily', run_date, NULL, * EXCLUDE (run_date) FROM daily_trips
    UNION ALL
    SELECT 'late', NULL, * REPLACE (
        coalesce(try(decode(store_and_fwd_flag)), replace(decode(store_and_fwd_flag, 'replace'), '?', chr(65533)))
        AS store_and_fwd_flag)
    FROM late_trips
),
typed AS NOT MATERIALIZED (
    SELECT source, run_date, file_id,
        VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
        TRY_CAST(f.passenger_count AS INTEGER) AS passenger_count,
        TRY_CAST(f.trip_distance::VARCHAR AS DECIMAL(12, 3)) AS trip_distance,
        TRY_CAST(RatecodeID AS INTEGER) AS ratecode_id,
        store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
        TRY_CAST(f.payment_type AS INTEGER) AS payment_type,
        TRY_CAST(f.fare_amount::VARCHAR AS DECIMAL(12, 2)) AS fare_amount,
        TRY_CAST(f.extra::VARCHAR AS DECIMAL(12, 2)) AS extra,
        TRY_CAST(f.mta_tax::VARCHAR AS DECIMAL(12, 2)) AS mta_tax,
        TRY_CAST(f.tip_amount::VARCHAR AS DECIMAL(12, 2)) AS tip_amount,
        TRY_CAST(f.tolls_amount::VARCHAR AS DECIMAL(12, 2)) AS tolls_amount,
        TRY_CAST(f.improvement_surcharge::VARCHAR AS DECIMAL(12, 2)) AS improvement_surcharge,
        TRY_CAST(f.total_amount::VARCHAR AS DECIMAL(12, 2)) AS total_amount,
        TRY_CAST(f.congestion_surcharge::VARCHAR AS DECIMAL(12, 2)) AS congestion_surcharge,
        TRY_CAST(f.Airport_fee::VARCHAR AS DECIMAL(12, 2)) AS airport_fee,
        TRY_CAST(f.cbd_congestion_fee::VARCHAR AS DECIMAL(12, 2)) AS cbd_congestion_fee,
        len(list_filter([f.passenger_count, RatecodeID, f.payment_type::DOUBLE],
                        lambda x: NOT isnan(x) AND (x <> trunc(x) OR x NOT BETWEEN -2147483648 AND 2147483647)))
        + len(list_filter([f.trip_distance], lambda x: NOT isnan(x) AND abs(x) >= 999999999.9995))
        + len(list_filter([f.fare_amount, f.extra, f.mta_tax, f.tip_amount, f.tolls_amount, f.improvement_surcharge,
                           f.total_amount, f.congestion_surcharge, f.Airport_fee, f.cbd_congestion_fee],
                          lambda x: NOT isnan(x) AND abs(x) >= 9999999999.995)) = 0 AS loadable
    FROM trip_files f
),
judged AS NOT MATERIALIZED (
    SELECT *, tpep_pickup_datetime::DATE AS pickup_date,
        passenger_count > 0 AND trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0
            AND (pu_location_id + do_location_id) IS NOT NULL
            AND coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS sound,
        sound AND date_trunc('month', pickup_date) = DATE '2026-01-01' AS valid
    FROM typed
),
bronze AS NOT MATERIALIZED (SELECT * EXCLUDE (source, run_date, file_id, loadable) FROM typed WHERE source = 'raw'),
extracts AS NOT MATERIALIZED (SELECT * EXCLUDE (source, file_id, loadable) FROM typed WHERE source = 'daily'),
uploads AS NOT MATERIALIZED (SELECT * EXCLUDE (source, run_date) FROM typed WHERE source = 'late'),
loadable_uploads AS (SELECT * EXCLUDE (loadable) FROM uploads QUALIFY bool_and(loadable) OVER (PARTITION BY file_id)),
-- The trips of all three sources that are clean in some period, with Silver's columns.
sound_trips AS NOT MATERIALIZED (
    SELECT source, run_date, file_id, valid, vendor_id,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, passenger_count,
        trip_distance::DECIMAL(12, 2) AS trip_distance, ratecode_id, store_and_fwd_flag,
        pu_location_id AS pulocation_id, do_location_id AS dolocation_id, payment_type,
        if(payment_type BETWEEN 1 AND 6,
           ['Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided Trip'][payment_type],
           'Other') AS payment_type_label,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge, airport_fee, pickup_date, hour(pickup_datetime)::INTEGER AS pickup_hour,
        rpad(dayname(pickup_date), 9, ' ') AS pickup_day_name, isodow(pickup_date) > 5 AS is_weekend,
        CASE WHEN pickup_hour < 5 OR pickup_hour > 21 THEN 'Night' WHEN pickup_hour < 12 THEN 'Morning'
             WHEN pickup_hour < 17 THEN 'Afternoon' ELSE 'Evening' END AS time_period,
        ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 60000 * 0.001)::DECIMAL(14, 2)
            AS trip_duration_minutes
    FROM judged
    WHERE sound AND loadable
),
clean AS NOT MATERIALIZED (
    SELECT * EXCLUDE (source, run_date, file_id, valid) FROM sound_trips WHERE source = 'raw' AND valid
),
-- The sound trips after every extract has replaced its day.
reissued AS NOT MATERIALIZED (
    SELECT * FROM sound_trips
    WHERE source = 'daily' OR source = 'raw' AND pickup_date NOT IN (SELECT run_date FROM daily_trips)
),
rejected AS NOT MATERIALIZED (
    SELECT *,
        list_filter([
            if(passenger_count <= 0, 'Invalid Passenger Count', NULL),
            if(trip_distance < 0, 'Negative Trip Distance', NULL),
            if(fare_amount < 0, 'Negative Fare', NULL),
            if(total_amount < 0, 'Negative Total Amount', NULL),
            if((pu_location_id + do_location_id) IS NULL, 'Missing Location', NULL),
            if(tpep_dropoff_datetime <= tpep_pickup_datetime, 'Invalid Time', NULL),
            if(date_trunc('month', pickup_date) <> DATE '2026-01-01', 'Outside Date Range', NULL),
            if((tpep_dropoff_datetime - tpep_pickup_datetime) IS NULL, 'Other', NULL)
        ], lambda issue: issue IS NOT NULL) AS issues,
        issues[1] AS issue_type,
        CASE WHEN list_has_any(issues, ['Invalid Passenger Count', 'Negative Total Amount']) THEN 'HIGH'
             WHEN list_has_any(issues, ['Negative Trip Distance', 'Negative Fare']) THEN 'MEDIUM'
             ELSE 'LOW' END AS severity
    FROM judged
    WHERE loadable AND NOT valid
),
zone_rows AS (
    SELECT release_date, LocationID AS location_id, texts[1] AS borough, texts[2] AS zone, texts[3] AS service_zone
    FROM (
        SELECT release_date, LocationID, list_transform([Borough, Zone, service_zone], lambda cell:
            if(coalesce(cell, '') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                      '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
               'Unknown', cell)) AS texts
        FROM (SELECT NULL::DATE AS release_date, * FROM raw_zones UNION ALL SELECT * FROM zone_updates)
    )
),
zones AS (SELECT * EXCLUDE (release_date) FROM zone_rows WHERE release_date IS NULL),
release_checks AS (
    SELECT release_date, count(*) AS total_rows, count(*) - count(LocationID) AS null_keys,
        count(DISTINCT LocationID) FILTER (copies > 1) AS repeated_keys,
        count(*) FILTER (length(Zone) > 100 OR length(Borough) > 50 OR length(service_zone) > 50) AS overlong_rows,
        greatest(null_keys, repeated_keys, overlong_rows) = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY release_date, LocationID) AS copies FROM zone_updates)
    GROUP BY release_date
),
zone_versions AS (
    SELECT * FROM zone_rows
    WHERE release_date IS NULL OR release_date IN (SELECT release_date FROM release_checks WHERE passed)
),
newest_zones AS (
    SELECT * FROM zone_versions
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY release_date DESC NULLS LAST) = 1
),
-- The clean trips of any source that Silver would refuse.
misfits AS (
    SELECT source, file_id FROM sound_trips
    WHERE valid AND (
        pulocation_id NOT IN (SELECT location_id FROM zones) OR dolocation_id NOT IN (SELECT location_id FROM zones)
        OR length(store_and_fwd_flag) > 1
        OR greatest(trip_distance, trip_duration_minutes, fare_amount, abs(extra), abs(mta_tax), abs(tip_amount),
                    abs(tolls_amount), abs(improvement_surcharge), total_amount, abs(congestion_surcharge),
                    abs(airport_fee)) >= 100000000)
),
file_verdicts AS (
    SELECT file_id, received_at, count(source) AS source_rows, count(*) FILTER (valid) AS clean_rows,
        CASE WHEN NOT bool_and(loadable) THEN 'unloadable'
             WHEN source_rows = 0 THEN 'empty'
             WHEN count(tpep_dropoff_datetime - tpep_pickup_datetime) < source_rows THEN 'null_timestamp'
             WHEN file_id IN (SELECT file_id FROM misfits) THEN 'constraint_violation'
             WHEN clean_rows = 0 THEN 'no_clean_trips'
             ELSE 'accepted' END AS outcome
    FROM late_files LEFT JOIN judged USING (file_id)
    GROUP BY file_id, received_at
),
accepted_trips AS (
    SELECT t.*, received_at FROM sound_trips t JOIN file_verdicts USING (file_id) WHERE valid AND outcome = 'accepted'
),
routes AS (
    SELECT pulocation_id AS pickup_zone_id, dolocation_id AS dropoff_zone_id, count(*) AS trip_count,
        ((sum(fare_amount) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(10, 2) AS avg_fare,
        ((sum(trip_duration_minutes) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(10, 2) AS avg_duration
    FROM clean
    GROUP BY ALL
),
-- The daily summary of the monthly file ('raw') and of the extracts ('daily').
days AS (
    SELECT source, pickup_date AS summary_date, count(*) AS total_trips,
        sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
        ((sum(fare_amount) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(10, 2) AS avg_fare,
        ((sum(trip_distance) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(10, 2) AS avg_trip_distance,
        ((sum(trip_duration_minutes) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(10, 2) AS avg_duration_min,
        list_unique(list(pulocation_id))::BIGINT AS unique_pickup_zones,
        list_unique(list(dolocation_id))::BIGINT AS unique_dropoff_zones
    FROM sound_trips
    WHERE source = 'raw' AND valid OR pickup_date = run_date
    GROUP BY source, pickup_date
),
-- The size of each data table if it is built, and the number of the stage that builds it.
table_sizes (table_name, built_by, total_rows) AS (
    SELECT 'bronze.raw_taxi_zones', 1, count(*) FROM zones
    UNION ALL SELECT 'bronze.raw_taxi_trips', 1, count(*) FROM raw_trips
    UNION ALL SELECT 'silver.taxi_zones', 3, count(*) FROM zones
    UNION ALL SELECT 'silver.taxi_trips_cleaned', 3, count(*) FROM clean
    UNION ALL SELECT 'silver.data_quality_issues', 3, count(*) FROM rejected WHERE source = 'raw'
    UNION ALL SELECT 'gold.daily_trip_summary', 5, count(DISTINCT pickup_date) FROM clean
    UNION ALL SELECT 'gold.hourly_demand_summary', 5, count(DISTINCT pickup_hour) FROM clean
    UNION ALL SELECT 'gold.zone_performance_summary', 5, count(*) FROM zones
    UNION ALL SELECT 'gold.payment_behavior_summary', 5, count(DISTINCT payment_type_label) FROM clean
    UNION ALL SELECT 'gold.route_performance_summary', 5, count(*) FROM routes WHERE trip_count >= 10
),
-- The stages that one run attempts.
run_stages AS (
    SELECT stage_no, stage, object_name, if(fails, 'FAILED', 'SUCCESS') AS status,
        if(fails, 0, (SELECT sum(total_rows) FROM table_sizes
                      WHERE table_name = object_name OR stage_no >= 5 AND built_by = 5))::BIGINT AS rows_affected
    FROM (
        SELECT 1 AS stage_no, 'bronze_load' AS stage, 'bronze.raw_taxi_trips' AS object_name,
            EXISTS (FROM typed WHERE source = 'raw' AND NOT loadable)
            OR EXISTS (FROM zones WHERE greatest(length(borough), length(zone), length(service_zone)) > 255) AS fails
        UNION ALL SELECT 2, 'bronze_validation', 'bronze.raw_taxi_trips',
            EXISTS (FROM table_sizes WHERE built_by = 1 AND total_rows = 0)
            OR EXISTS (FROM bronze WHERE (tpep_dropoff_datetime - tpep_pickup_datetime) IS NULL)
        UNION ALL SELECT 3, 'silver_transform', 'silver.taxi_trips_cleaned',
            EXISTS (FROM misfits WHERE source = 'raw')
            OR EXISTS (FROM zones WHERE length(zone) > 100 OR greatest(length(borough), length(service_zone)) > 50)
        UNION ALL SELECT 4, 'silver_validation', 'silver.taxi_trips_cleaned', NOT EXISTS (FROM clean)
        UNION ALL SELECT 5, 'gold_build', 'gold.daily_trip_summary', false
        UNION ALL SELECT 6, 'gold_validation', 'gold.daily_trip_summary',
            EXISTS (FROM table_sizes WHERE built_by = 5 AND total_rows = 0)
    )
    QUALIFY stage_no <= coalesce(min(stage_no) FILTER (fails) OVER (), 6)
),
-- The size of all eleven tables after one run.
run_tables AS (
    SELECT table_name, if(status = 'SUCCESS', total_rows, 0) AS total_rows
    FROM table_sizes LEFT JOIN run_stages ON stage_no = built_by
    UNION ALL SELECT 'audit.load_audit', count(*) FROM run_stages
),
usable_events AS (SELECT * FROM audit_events WHERE coalesce(rows_affected, 0) >= 0),
attempts AS (
    SELECT audit_id, s.run_id, s.stage, s.object_name,
        if(e.status = 'SUCCESS', coalesce(e.rows_affected, 0), 0) AS rows_affected,
        coalesce(e.status, s.status) AS status,
        CASE WHEN e.status = 'FAILED' THEN e.message[:1000]
             WHEN e.message <> '' THEN e.message
             WHEN e.status = 'SUCCESS' THEN 'Stage execution completed successfully' END AS message,
        s.logged_at AS started_at, e.logged_at AS finished_at
    FROM (SELECT DISTINCT ON (audit_id) * FROM usable_events WHERE status = 'STARTED' ORDER BY event_id) s
    LEFT JOIN (SELECT DISTINCT ON (audit_id) * FROM usable_events
               WHERE status IN ('SUCCESS', 'FAILED') ORDER BY event_id DESC) e USING (audit_id)
),
-- The scheduler's runs, the daily runs and the two that the drills start, with their version 5 UUIDs (OID namespace).
run_ids AS (
    SELECT run_name, sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(run_name)) AS digest,
        concat_ws('-', digest[1:8], digest[9:12], '5' || digest[14:16],
                  lower(hex(8 + ('0x' || digest[17])::INTEGER % 4)) || digest[18:20], digest[21:32]) AS run_id
    FROM (SELECT run_name FROM job_runs UNION SELECT 'daily__' || run_date FROM daily_trips
          UNION VALUES ('scheduled__2026-02-01T00:00:00+00:00'), ('manual__restart'))
),
runs AS (SELECT job_runs.*, run_id FROM job_runs JOIN run_ids USING (run_name))
