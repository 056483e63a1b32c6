WITH {{staged_load}},
figures(table_name, old_rows, old_key, old_closed, new_rows, now_closed) AS (
  SELECT 'silver_dim_product_line', count(*), max(product_line_key), 0,
    (SELECT count(DISTINCT product_line) FROM sound
      ANTI JOIN silver_dim_product_line ON product_line = product_line_name), 0
  FROM silver_dim_product_line
  UNION ALL
  SELECT 'silver_dim_branch', count(*), max(branch_key), count(*) FILTER (is_current <> 1),
    (SELECT count(*) FROM opened), (SELECT count(*) FROM branches_after WHERE is_current <> 1)
  FROM silver_dim_branch
  UNION ALL
  SELECT 'silver_fact_sales', count(*), max(sales_key), 0, (SELECT count(*) FROM added), 0
  FROM silver_fact_sales
)
SELECT
  unnest(['before', 'after_failure']) AS moment,
  table_name, old_rows AS row_count, old_key AS max_key, old_closed AS closed_rows
FROM figures
UNION ALL
SELECT
  'after_success', table_name, old_rows + new_rows,
  if(new_rows = 0, old_key, ifnull(old_key, 0) + new_rows), now_closed
FROM figures
