SELECT array_to_string(issues, '|') AS broken_rules, len(issues)::INTEGER AS rule_count, count(*) AS rejected_trips
FROM rejected
WHERE source = 'raw'
GROUP BY issues
