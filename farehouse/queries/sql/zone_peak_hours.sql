SELECT pulocation_id, is_weekend, row_number() OVER (alike ORDER BY count(*) DESC, pickup_hour)::INTEGER AS peak_rank,
    pickup_hour, count(*) AS total_trips,
    (count(*) * 100000 // sum(count(*)) OVER alike * 0.001)::DECIMAL(5, 2) AS percentage_of_zone
FROM clean
GROUP BY pulocation_id, is_weekend, pickup_hour
WINDOW alike AS (PARTITION BY pulocation_id, is_weekend)
QUALIFY peak_rank <= 3
