WITH offer AS (
    SELECT 'gold.zone_performance_summary' AS table_name, [location_id] AS ids FROM newest_zones
    UNION ALL
    SELECT 'gold.route_performance_summary', [pulocation_id, dolocation_id]
    FROM sound_trips
    WHERE valid AND (source = 'raw' OR file_id IN (SELECT file_id FROM loadable_uploads))
    GROUP BY pulocation_id, dolocation_id HAVING count(*) >= 10
),
lookups AS (
    SELECT 1 AS attempt, coalesce(list(location_id), []) AS listed FROM zones
    UNION ALL
    SELECT 2, coalesce(list(location_id), []) FROM newest_zones
),
tried AS (
    SELECT attempt, table_name, total_rows AS rows_before, count(ids) AS offered_rows,
        count(*) FILTER (NOT list_has_all(listed, ids)) AS violating_rows
    FROM lookups, table_sizes LEFT JOIN offer USING (table_name)
    WHERE table_name IN ('gold.zone_performance_summary', 'gold.route_performance_summary')
    GROUP BY attempt, table_name, total_rows
)
SELECT attempt, table_name, offered_rows, violating_rows, status,
    if(status = 'SUCCESS', offered_rows, rows_before) AS rows_after
FROM (SELECT *, if(max(violating_rows) OVER (PARTITION BY attempt) > 0, 'FAILED', 'SUCCESS') AS status FROM tried)
