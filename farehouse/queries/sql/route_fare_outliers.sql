WITH quartiles AS (
    SELECT pulocation_id, dolocation_id,
        list_sort(list(fare_amount))[(count(*) + 3) // 4]::DECIMAL(10, 2) AS q1_fare,
        list_sort(list(fare_amount))[(3 * count(*) + 3) // 4]::DECIMAL(10, 2) AS q3_fare
    FROM clean
    GROUP BY pulocation_id, dolocation_id
    HAVING count(*) >= 10
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pulocation_id, dolocation_id,
    fare_amount::DECIMAL(10, 2) AS fare_amount, q1_fare, q3_fare, if(fare_amount > q3_fare, 'high', 'low') AS direction
FROM clean JOIN quartiles USING (pulocation_id, dolocation_id)
WHERE greatest(fare_amount - q3_fare, q1_fare - fare_amount) > 3 * (q3_fare - q1_fare)
