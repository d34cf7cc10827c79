SELECT location_id, valid_from, valid_to, borough, zone, count(pickup_date) AS total_pickups,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT *, release_date AS valid_from,
        lead(release_date) OVER (PARTITION BY location_id ORDER BY release_date NULLS FIRST) AS valid_to
    FROM zone_versions
)
LEFT JOIN clean ON pulocation_id = location_id
    AND coalesce(pickup_date >= valid_from, true) AND coalesce(pickup_date < valid_to, true)
GROUP BY ALL
