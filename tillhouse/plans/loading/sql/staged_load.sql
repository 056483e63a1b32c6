records AS (
  SELECT
    *,
    max(extracted_at) OVER () AS delivered_at,
    false AS fractional,
    try_cast(total::VARCHAR AS DECIMAL(32, 4)) AS amount
  FROM bronze_sales_raw
),
on_file AS ({{current_branches}}),
stored AS (FROM silver_fact_sales),
{{load_effects}},
opened AS (FROM versions WHERE isfinite(since)),
branches_after AS (
  SELECT old.* REPLACE (
    coalesce(closed_at, valid_to) AS valid_to, if(closed_at IS NULL, is_current, 0) AS is_current)
  FROM silver_dim_branch old
  LEFT JOIN (SELECT branch_key, since AS closed_at FROM on_file JOIN opened USING (branch_code))
    USING (branch_key)
  UNION ALL
  SELECT NULL, branch_code, city, since, NULL, 1, since FROM opened
)
