SELECT vendor_id, pickup_datetime, dropoff_datetime, pulocation_id, dolocation_id, count(*) AS copies,
    count(DISTINCT total_amount) AS distinct_totals,
    (sum(total_amount) - max(total_amount))::DECIMAL(20, 2) AS surplus_revenue
FROM clean
GROUP BY ALL
HAVING copies > 1
