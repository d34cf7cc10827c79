WITH on_the_road AS (
    SELECT * FROM (
        SELECT pickup_datetime, passenger_count,
            unnest(range(date_trunc('minute', pickup_datetime), least(dropoff_datetime, TIMESTAMP '2026-02-01'),
                         INTERVAL 1 MINUTE)) AS minute_mark
        FROM clean
    )
    WHERE minute_mark >= pickup_datetime
)
SELECT minute_mark, count(passenger_count) AS active_trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS active_passengers
FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-02-01', INTERVAL 1 MINUTE) marks (minute_mark)
LEFT JOIN on_the_road USING (minute_mark)
GROUP BY minute_mark
