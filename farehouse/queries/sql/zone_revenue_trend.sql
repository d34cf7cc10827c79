WITH calendar AS (SELECT location_id, DATE '2026-01-01' + unnest(range(31))::INTEGER AS summary_date FROM zones),
daily AS (SELECT pulocation_id, pickup_date, count(*) AS trips, sum(total_amount) AS revenue FROM clean GROUP BY ALL)
SELECT location_id, summary_date,
    sum(if(pickup_date = summary_date, trips, 0))::BIGINT AS total_trips,
    sum(if(pickup_date = summary_date, revenue, 0))::DECIMAL(20, 2) AS total_revenue,
    sum(if(pickup_date > summary_date - 7, revenue, 0))::DECIMAL(20, 2) AS revenue_7d,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue_to_date,
    if(day(summary_date) > 7, total_revenue - sum(if(pickup_date = summary_date - 7, revenue, 0)), NULL)::DECIMAL(20, 2)
        AS week_change
FROM calendar LEFT JOIN daily ON pulocation_id = location_id AND pickup_date <= summary_date
GROUP BY location_id, summary_date
