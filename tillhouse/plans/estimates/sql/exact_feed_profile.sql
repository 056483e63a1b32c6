-- The feed profile with true distinct counts.
SELECT
  delivered_at,
  column_name,
  count(*) - count(value) AS missing_count,
  max(length(value)) AS max_length,
  count(DISTINCT value) AS distinct_values
FROM (
  SELECT *, if(cell IN ({{missing_markers}}), NULL, cell) AS value
  FROM till_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({{record_columns}}))
)
GROUP BY ALL
