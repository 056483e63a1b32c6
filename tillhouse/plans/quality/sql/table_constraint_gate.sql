WITH b AS (FROM migrated_dim_branch), f AS (FROM migrated_fact_sales),
findings(table_name, rule, column_names, violating_rows) AS (
  SELECT 'migrated_dim_branch', 'not_null', *
  FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (valid_to))) FROM b) ON COLUMNS(*))
  UNION ALL
  SELECT 'migrated_fact_sales', 'not_null', *
  FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('_key|_hash|_date|_at$')) FROM f) ON COLUMNS(*))
  UNION ALL
  SELECT 'migrated_dim_branch', 'unique', 'branch_key', count(*)
  FROM (FROM b QUALIFY count(branch_key) OVER (PARTITION BY branch_key) > 1)
  UNION ALL
  SELECT 'migrated_dim_branch', 'unique', 'branch_code,valid_from', count(valid_from)
  FROM (FROM b QUALIFY count(branch_code) OVER (PARTITION BY branch_code, valid_from) > 1)
  UNION ALL
  SELECT 'migrated_fact_sales', 'unique', 'sales_key', count(*)
  FROM (FROM f QUALIFY count(sales_key) OVER (PARTITION BY sales_key) > 1)
  UNION ALL
  SELECT 'migrated_fact_sales', 'unique', 'row_hash', count(*)
  FROM (FROM f QUALIFY count(row_hash) OVER (PARTITION BY row_hash) > 1)
  UNION ALL
  SELECT 'migrated_fact_sales', 'foreign_key', 'product_line_key', count(product_line_key)
  FROM f ANTI JOIN silver_dim_product_line USING (product_line_key)
  UNION ALL
  SELECT 'migrated_fact_sales', 'foreign_key', 'branch_key', count(branch_key)
  FROM f ANTI JOIN b USING (branch_key)
)
SELECT *, violating_rows = 0 AS passed FROM findings
