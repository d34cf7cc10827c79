SELECT *, dropoffs - pickups AS net_flow,
    sum(dropoffs - pickups) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT
        AS running_net_flow
FROM (
    SELECT location_id, date_trunc('hour', moment) AS hour_start, count(*) FILTER (leaves) AS pickups,
        count(*) FILTER (NOT leaves) AS dropoffs
    FROM (
        SELECT pulocation_id AS location_id, pickup_datetime AS moment, true AS leaves FROM clean
        UNION ALL SELECT dolocation_id, dropoff_datetime, false FROM clean
    )
    GROUP BY ALL
)
