WITH offered AS (SELECT * EXCLUDE (file_id) FROM loadable_uploads),
marked AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, total_amount,
        to_json(offered)::VARCHAR IN (SELECT to_json(bronze)::VARCHAR FROM bronze) AS held,
        row_number() OVER (PARTITION BY offered) AS copy_no
    FROM offered
)
SELECT pickup_date, count(*) AS offered_rows, count(*) FILTER (held) AS already_present,
    count(*) FILTER (NOT held AND copy_no = 1) AS inserted_rows,
    count(*) FILTER (NOT held AND copy_no > 1) AS repeated_rows,
    coalesce(sum(total_amount) FILTER (NOT held AND copy_no = 1), 0)::DECIMAL(20, 2) AS inserted_amount
FROM marked
GROUP BY pickup_date
