SELECT stage, attempts, succeeded, failed, unfinished, recovered_runs,
    seconds[(succeeded + 1) // 2] AS median_seconds, seconds[(95 * succeeded + 99) // 100] AS p95_seconds
FROM (
    SELECT stage, count(*) AS attempts, count(*) FILTER (status = 'SUCCESS') AS succeeded,
        count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'STARTED') AS unfinished,
        count(DISTINCT run_id) FILTER (status = 'FAILED' AND EXISTS (
            FROM attempts retry WHERE retry.status = 'SUCCESS' AND retry.run_id = a.run_id
                AND retry.stage IS NOT DISTINCT FROM a.stage AND retry.audit_id > a.audit_id)) AS recovered_runs,
        list_sort(list((epoch_us(finished_at) - epoch_us(started_at)) // 1000000) FILTER (status = 'SUCCESS'))
            AS seconds
    FROM attempts a
    GROUP BY stage
)
