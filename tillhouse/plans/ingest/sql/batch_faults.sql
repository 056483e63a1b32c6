-- The verdict on each delivery in a relation `records` of cleaned records.
SELECT *, repeated_hashes + fractional_quantities + conflicting_branches = 0 AS accepted
FROM (
  SELECT
    delivered_at,
    count(*) AS record_count,
    count(DISTINCT row_hash) FILTER (copies > 1) AS repeated_hashes,
    count(*) FILTER (fractional) AS fractional_quantities,
    count(DISTINCT branch) FILTER (cities > 1) AS conflicting_branches
  FROM (
    SELECT
      *,
      count(*) OVER (PARTITION BY delivered_at, row_hash) AS copies,
      count(DISTINCT city) OVER (PARTITION BY delivered_at, branch) AS cities
    FROM records
  )
  GROUP BY ALL
)
