SELECT vendor_id, pickup_date, count(*) AS total_trips, count(*) FILTER (gap > 0) AS over_billed,
    count(*) FILTER (gap < 0) AS under_billed, sum(gap)::DECIMAL(20, 2) AS net_gap,
    max(abs(gap))::DECIMAL(20, 2) AS largest_gap
FROM (
    SELECT *, total_amount - list_sum([fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                                       congestion_surcharge, airport_fee, cbd_congestion_fee]) AS gap
    FROM judged
    WHERE source = 'raw' AND valid
)
GROUP BY ALL
