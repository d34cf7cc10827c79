WITH stages AS (
    SELECT unnest(['bronze_load', 'bronze_validation', 'silver_transform', 'silver_validation', 'gold_build',
                   'gold_validation']) AS stage, unnest(range(6)) AS place
),
latest AS (SELECT DISTINCT ON (run_id, stage) * FROM attempts ORDER BY audit_id DESC),
stopped AS (
    SELECT DISTINCT ON (run_id) run_id, stage AS resume_stage, coalesce(status, 'NOT_RUN') AS stopped_as
    FROM (FROM runs, stages) LEFT JOIN latest USING (run_id, stage)
    WHERE status IS DISTINCT FROM 'SUCCESS'
    ORDER BY place
),
spans AS (
    SELECT run_id, count(*) AS tries, greatest(max(started_at), max(finished_at)) AS last_seen
    FROM attempts
    GROUP BY ALL
)
SELECT run_name, run_id, run_date, coalesce(tries, 0) AS attempts,
    started_at + INTERVAL 7 HOUR AS start_time, last_seen + INTERVAL 7 HOUR AS end_time,
    (epoch_us(last_seen) - epoch_us(started_at)) // 1000000 AS duration_seconds,
    coalesce(stopped_as, 'SUCCESS') AS status, resume_stage
FROM runs LEFT JOIN spans USING (run_id) LEFT JOIN stopped USING (run_id)
