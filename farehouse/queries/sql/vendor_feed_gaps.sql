SELECT vendor_id, pickup_datetime AS gap_start,
    lead(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM clean
WHERE vendor_id IS NOT NULL
QUALIFY gap_seconds >= 3600
