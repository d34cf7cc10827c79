WITH refunds AS (
    SELECT vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        pu_location_id AS pulocation_id, do_location_id AS dolocation_id, -total_amount AS amount, count(*) AS reversals
    FROM bronze
    WHERE total_amount < 0
    GROUP BY ALL
)
SELECT r.*, count(c.total_amount) AS charges, least(reversals, count(c.total_amount)) AS matched_pairs,
    (least(reversals, count(c.total_amount)) * amount)::DECIMAL(20, 2) AS reversed_revenue
FROM refunds r LEFT JOIN clean c
    ON c.vendor_id IS NOT DISTINCT FROM r.vendor_id AND c.total_amount = r.amount
    AND c.pickup_datetime = r.pickup_datetime AND c.dropoff_datetime = r.dropoff_datetime
    AND c.pulocation_id = r.pulocation_id AND c.dolocation_id = r.dolocation_id
GROUP BY r.vendor_id, r.pickup_datetime, r.dropoff_datetime, r.pulocation_id, r.dolocation_id, amount, reversals
