SELECT location_id, pickup_date, count(kind) AS touching_trips, count(*) FILTER (kind = 'internal') AS internal_trips,
    count(*) FILTER (kind = 'outbound') AS outbound_trips, count(*) FILTER (kind = 'inbound') AS inbound_trips,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS touching_revenue
FROM zones LEFT JOIN (
    SELECT pulocation_id AS location_id, if(pulocation_id = dolocation_id, 'internal', 'outbound') AS kind,
        pickup_date, total_amount
    FROM clean
    UNION ALL
    SELECT dolocation_id, 'inbound', pickup_date, total_amount FROM clean WHERE pulocation_id <> dolocation_id
) USING (location_id)
GROUP BY ALL
