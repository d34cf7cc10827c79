SELECT audit_id, run_id, stage, MAP {'FAILED': 'FAILED', 'STARTED': 'UNFINISHED', 'SUCCESS': 'SLOW'}[status] AS alert,
    started_at, finished_at
FROM attempts
WHERE status <> 'SUCCESS' OR epoch_us(finished_at) - epoch_us(started_at) > 600000000
