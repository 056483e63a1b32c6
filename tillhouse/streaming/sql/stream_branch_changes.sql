SELECT
  record_id,
  delivered_at,
  branch,
  lag(r.city, 1, b.city) OVER (PARTITION BY branch ORDER BY delivered_at, record_id) AS old_city,
  r.city AS new_city
FROM ({{cleaned_feed}}) r LEFT JOIN ({{current_branches}}) b ON branch = branch_code
WHERE branch IS NOT NULL AND r.city IS NOT NULL
QUALIFY old_city IS DISTINCT FROM new_city
