WITH {{landing_load}},
sales AS (
  FROM added
  SEMI JOIN (SELECT branch_code, max(since) AS since FROM versions GROUP BY ALL)
    USING (branch_code, since)
)
FROM ({{best_three_lines}})
