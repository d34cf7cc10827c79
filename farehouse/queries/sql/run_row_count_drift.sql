WITH latest AS (SELECT DISTINCT ON (run_id, stage) * FROM attempts WHERE status = 'SUCCESS' ORDER BY audit_id DESC)
SELECT run_name, feed_id, run_date, b.rows_affected AS bronze_rows, s.rows_affected AS clean_rows,
    lag(b.rows_affected) OVER (PARTITION BY feed_id ORDER BY run_date, b.audit_id) AS previous_bronze_rows,
    bronze_rows / nullif(previous_bronze_rows, 0) AS change_ratio, clean_rows / nullif(bronze_rows, 0) AS clean_ratio
FROM runs r
JOIN latest b ON b.run_id = r.run_id AND b.stage = 'bronze_load'
LEFT JOIN latest s ON s.run_id = r.run_id AND s.stage = 'silver_transform'
