WITH load AS (SELECT NOT EXISTS (FROM uploads WHERE NOT loadable) AS succeeds),
held AS (SELECT * FROM judged WHERE source = (SELECT if(succeeds, 'late', 'raw') FROM load)),
offered AS (FROM held UNION ALL FROM judged WHERE file_id IN (SELECT file_id FROM loadable_uploads)),
rebuild AS (
    SELECT NOT EXISTS (
        FROM offered o JOIN misfits m ON o.source = m.source AND o.file_id IS NOT DISTINCT FROM m.file_id
    ) AS succeeds
),
silver AS (
    SELECT total_amount FROM offered WHERE valid AND (FROM rebuild)
    UNION ALL SELECT total_amount FROM clean WHERE NOT (FROM rebuild)
)
SELECT 'bronze_load' AS stage, if((FROM load), 'SUCCESS', 'FAILED') AS status,
    (SELECT count(*) FROM raw_trips) AS rows_before, count(*) AS rows_after,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue_after
FROM held
UNION ALL
SELECT 'silver_transform', if((FROM rebuild), 'SUCCESS', 'FAILED'), (SELECT count(*) FROM clean), count(*),
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2)
FROM silver
