SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS kept_rows,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_amount
FROM (SELECT DISTINCT * FROM bronze)
GROUP BY ALL
