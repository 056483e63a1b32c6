WITH periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY branch_code ORDER BY valid_from, ends) AS next_from
  FROM (
    SELECT DISTINCT branch_code, valid_from, ifnull(valid_to, 'infinity') AS ends
    FROM migrated_dim_branch
    WHERE valid_from IS NOT NULL
  )
)
SELECT *, current_rows = 1 AND greatest(flag_conflicts, gap_count, overlap_count) = 0 AS sound
FROM (
  SELECT
    branch_code,
    count(*) AS version_rows,
    count(*) FILTER (is_current = 1) AS current_rows,
    count(*) FILTER (ifnull(is_current = 1, false) = (valid_to IS NOT NULL)) AS flag_conflicts,
    (SELECT count(*) FROM periods WHERE branch_code = b.branch_code AND ends < next_from)
      AS gap_count,
    (SELECT count(*) FROM periods WHERE branch_code = b.branch_code AND ends > next_from)
      AS overlap_count
  FROM migrated_dim_branch b
  WHERE branch_code IS NOT NULL
  GROUP BY branch_code
)
