SELECT * EXCLUDE (source),
    CASE WHEN count(*) OVER same_day = 2 THEN 'updated' WHEN source = 'raw' THEN 'kept' ELSE 'inserted' END
        AS merge_action
FROM days
WINDOW same_day AS (PARTITION BY summary_date)
QUALIFY source = 'daily' OR count(*) OVER same_day = 1
