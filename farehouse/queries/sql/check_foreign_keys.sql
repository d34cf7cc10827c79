SELECT column_name, location_id, count(*) AS violations, count(DISTINCT file_id) AS files, min(file_id) AS first_file_id
FROM (
    SELECT 'PULocationID' AS column_name, PULocationID AS location_id, file_id FROM late_trips
    UNION ALL SELECT 'DOLocationID', DOLocationID, file_id FROM late_trips
)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM raw_zones)
GROUP BY ALL
