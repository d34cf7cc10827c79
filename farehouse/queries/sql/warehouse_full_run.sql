SELECT stage_no, (SELECT run_id FROM run_ids WHERE run_name = 'scheduled__2026-02-01T00:00:00+00:00') AS run_id,
    stage, object_name, status, rows_affected
FROM run_stages
