-- The nth refund of a ride and amount cancels its nth charge.
WITH marked AS (
    SELECT *, valid AND row_number() OVER (alike ORDER BY valid DESC NULLS LAST)
        <= count(*) FILTER (total_amount < 0) OVER alike AS cancelled
    FROM (
        SELECT *, (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id) AS ride
        FROM judged WHERE source = 'raw'
    )
    WINDOW alike AS (PARTITION BY ride, abs(total_amount))
),
fates AS (
    SELECT pickup_date, valid, coalesce(total_amount, 0) AS amount,
        CASE WHEN NOT valid THEN 'quarantined' WHEN valid IS NULL THEN 'dropped' WHEN cancelled THEN 'reversed'
             WHEN row_number() OVER (PARTITION BY ride, valid, cancelled ORDER BY total_amount DESC) = 1 THEN 'net'
             ELSE 'duplicate' END AS fate
    FROM marked
)
SELECT pickup_date, sum(amount)::DECIMAL(20, 2) AS bronze_amount,
    sum(if(fate = 'quarantined', amount, 0))::DECIMAL(20, 2) AS quarantined_amount,
    sum(if(fate = 'dropped', amount, 0))::DECIMAL(20, 2) AS dropped_amount,
    sum(if(valid, amount, 0))::DECIMAL(20, 2) AS mart_revenue,
    sum(if(fate = 'reversed', amount, 0))::DECIMAL(20, 2) AS reversed_revenue,
    sum(if(fate = 'duplicate', amount, 0))::DECIMAL(20, 2) AS duplicate_revenue,
    sum(if(fate = 'net', amount, 0))::DECIMAL(20, 2) AS net_revenue
FROM fates
GROUP BY pickup_date
