WITH log AS (SELECT *, count(*) AS copies FROM audit_events GROUP BY ALL),
pairs AS (
    SELECT count(*) FILTER (status = 'STARTED') AS starts, count(*) FILTER (status IN ('SUCCESS', 'FAILED')) AS ends
    FROM log GROUP BY audit_id
)
SELECT *, violations = 0 AS passed FROM (
    SELECT 'repeated_event' AS check_name, count(*) AS violations FROM log WHERE copies > 1
    UNION ALL SELECT 'unknown_status', count(*) FROM log WHERE status NOT IN ('STARTED', 'SUCCESS', 'FAILED')
    UNION ALL SELECT 'negative_rows', count(*) FROM log WHERE rows_affected < 0
    UNION ALL SELECT 'missing_field', count(*) FROM log
        WHERE status = 'STARTED' AND run_id || stage || object_name IS NULL
    UNION ALL SELECT 'overlong_field', count(*) FROM log WHERE length(stage) > 50 OR length(object_name) > 200
    UNION ALL SELECT 'end_without_start', count(*) FROM pairs WHERE ends > 0 AND starts = 0
    UNION ALL SELECT 'start_without_end', count(*) FROM pairs WHERE starts > 0 AND ends = 0
    UNION ALL SELECT 'several_ends', count(*) FROM pairs WHERE ends > 1
    UNION ALL SELECT 'unknown_run', count(DISTINCT run_id) FROM log ANTI JOIN runs USING (run_id)
)
