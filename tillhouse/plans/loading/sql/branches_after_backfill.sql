-- The dimension without its keys, whose order within a batch is free.
SELECT
  *,
  lead(valid_from) OVER (PARTITION BY branch_code ORDER BY valid_from) AS valid_to,
  (valid_to IS NULL)::INTEGER AS is_current
FROM (
  FROM (
    SELECT branch AS branch_code, arg_max(city, record_id) AS city, delivered_at AS valid_from
    FROM ({{cleaned_feed}})
    WHERE branch IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
  )
  QUALIFY city IS DISTINCT FROM lag(city) OVER (PARTITION BY branch_code ORDER BY valid_from)
)
