WITH {{feed_load}}
SELECT record_id, row_hash, branch, total, delivered_at AS held_at, since AS released_at, first.city
FROM sound LEFT JOIN versions AS first ON branch = branch_code AND city_before IS NULL
WHERE txn_date IS NOT NULL AND product_line IS NOT NULL AND branch IS NOT NULL
  AND (since IS NULL OR since > delivered_at)
