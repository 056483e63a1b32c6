-- The sales added, without their keys, if the second delivery comes after a newer one was loaded.
WITH offered AS (
  SELECT *, dense_rank() OVER (ORDER BY delivered_at) = 2 AS late FROM ({{cleaned_feed}})
),
records AS (FROM offered WHERE NOT late),
on_file AS ({{current_branches}}),
stored AS (FROM silver_fact_sales),
{{load_effects}},
late_records AS (WITH records AS (FROM offered WHERE late) {{sound_records}}),
last_versions AS (
  SELECT branch_code, city, valid_from FROM versions QUALIFY since = max(since) OVER (PARTITION BY branch_code)
  UNION
  SELECT branch, city, delivered_at FROM late_records
  WHERE city IS NOT NULL AND branch IS NOT NULL AND branch NOT IN (SELECT branch_code FROM versions)
),
all_added AS (
  FROM added
  UNION ALL BY NAME
  SELECT r.* EXCLUDE (city), v.*, product_line AS product_line_name, delivered_at AS loaded_at
  FROM late_records r JOIN last_versions v ON branch = branch_code
  WHERE txn_date IS NOT NULL AND product_line IS NOT NULL
    AND row_hash NOT IN (SELECT row_hash FROM stored UNION ALL SELECT row_hash FROM added)
)
SELECT
  row_hash, product_line_name, branch_code, a.city, a.valid_from,
  (a.valid_from = v.valid_from)::INT AS is_current, txn_date, total, rating, payment, loaded_at
FROM all_added a JOIN last_versions v USING (branch_code)
