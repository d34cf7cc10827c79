SELECT run_id, stage, count(*) OVER tries AS attempts, status, rows_affected,
    min(started_at) OVER tries + INTERVAL 7 HOUR AS start_time, finished_at + INTERVAL 7 HOUR AS end_time,
    (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS duration_seconds
FROM attempts
WINDOW tries AS (PARTITION BY run_id, stage)
QUALIFY audit_id = max(audit_id) OVER tries
