SELECT stage, attempt, (SELECT run_id FROM run_ids WHERE run_name = 'manual__restart') AS run_id, status, rows_affected
FROM (
    SELECT stage, if(stage_no = 3, 2, 1) AS attempt, status, rows_affected FROM run_stages
    UNION ALL SELECT stage, 1, 'FAILED', 0 FROM run_stages WHERE stage_no = 3
    UNION ALL SELECT stage, 2, 'FAILED', 0 FROM run_stages WHERE stage_no < 3 AND status = 'FAILED'
)
