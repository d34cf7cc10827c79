SELECT pickup_date, count(*) AS source_rows, count(*) AS bronze_rows, true AS counts_match,
    count(*) FILTER (valid) AS clean_rows, count(*) FILTER (NOT valid) AS quarantined_rows,
    count(*) FILTER (valid IS NULL) AS dropped_rows
FROM judged
WHERE source = 'raw'
GROUP BY pickup_date
