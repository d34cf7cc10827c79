SELECT 'quarantine' AS destination, issue_type, severity, count(*) AS total_rows,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_amount
FROM rejected
WHERE source = 'late'
GROUP BY ALL
UNION ALL
SELECT CASE WHEN NOT loadable THEN 'unloadable' WHEN valid THEN 'clean' ELSE 'dropped' END AS destination, NULL, NULL,
    count(*), sum(if(loadable, coalesce(total_amount, 0), NULL))::DECIMAL(20, 2)
FROM judged
WHERE source = 'late' AND (NOT loadable OR valid IS NOT false)
GROUP BY destination
