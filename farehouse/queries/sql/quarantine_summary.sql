SELECT vendor_id, issue_type, severity, count(*) AS rejected_trips,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_amount,
    (count(*) * 100000 // sum(count(*)) OVER (PARTITION BY vendor_id) * 0.001)::DECIMAL(5, 2) AS percentage_of_vendor
FROM rejected
WHERE source = 'raw'
GROUP BY vendor_id, issue_type, severity
