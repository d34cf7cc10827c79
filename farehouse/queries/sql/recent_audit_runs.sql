SELECT row_number() OVER (ORDER BY started_at DESC, audit_id DESC)::INTEGER AS recency,
    run_id, stage, status, rows_affected, started_at, finished_at
FROM attempts
QUALIFY recency <= 10
