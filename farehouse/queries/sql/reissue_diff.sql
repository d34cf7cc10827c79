WITH old AS (
    SELECT tpep_pickup_datetime::DATE AS day, * FROM bronze WHERE day IN (SELECT run_date FROM daily_trips)
),
changes AS (
    SELECT 0 AS effect, * FROM (FROM extracts INTERSECT ALL FROM old)
    UNION ALL SELECT 1, * FROM (FROM extracts EXCEPT ALL FROM old)
    UNION ALL SELECT -1, * FROM (FROM old EXCEPT ALL FROM extracts)
)
SELECT run_date, count(*) FILTER (effect = 0) AS unchanged_rows, count(*) FILTER (effect < 0) AS removed_rows,
    count(*) FILTER (effect > 0) AS added_rows, coalesce(sum(effect * total_amount), 0)::DECIMAL(20, 2) AS amount_change
FROM changes
GROUP BY run_date
