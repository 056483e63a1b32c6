WITH findings(table_name, rule, column_names, violating_rows) AS (
  SELECT 'bronze_sales_raw', 'not_null', * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS('row_hash|extracted_at')) FROM bronze_sales_raw)
    ON COLUMNS(*))
  UNION ALL
  SELECT 'bronze_sales_raw', 'unique', 'row_hash', count(row_hash) FROM (
    FROM bronze_sales_raw
    QUALIFY count(row_hash) OVER (PARTITION BY row_hash) > 1)
  UNION ALL
  SELECT 'silver_dim_product_line', 'not_null', * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM silver_dim_product_line)
    ON COLUMNS(*))
  UNION ALL
  SELECT 'silver_dim_product_line', 'unique', 'product_line_key', count(product_line_key) FROM (
    FROM silver_dim_product_line
    QUALIFY count(product_line_key) OVER (PARTITION BY product_line_key) > 1)
  UNION ALL
  SELECT 'silver_dim_product_line', 'unique', 'product_line_name', count(product_line_name) FROM (
    FROM silver_dim_product_line
    QUALIFY count(product_line_name) OVER (PARTITION BY product_line_name) > 1)
  UNION ALL
  SELECT 'silver_dim_branch', 'not_null', * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (valid_to))) FROM silver_dim_branch)
    ON COLUMNS(*))
  UNION ALL
  SELECT 'silver_dim_branch', 'unique', 'branch_key', count(branch_key) FROM (
    FROM silver_dim_branch
    QUALIFY count(branch_key) OVER (PARTITION BY branch_key) > 1)
  UNION ALL
  SELECT 'silver_dim_branch', 'unique', 'branch_code,valid_from', count(valid_from) FROM (
    FROM silver_dim_branch
    QUALIFY count(branch_code) OVER (PARTITION BY branch_code, valid_from) > 1)
  UNION ALL
  SELECT 'silver_fact_sales', 'not_null', * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS('_key|_hash|_date|_at$')) FROM silver_fact_sales)
    ON COLUMNS(*))
  UNION ALL
  SELECT 'silver_fact_sales', 'unique', 'sales_key', count(sales_key) FROM (
    FROM silver_fact_sales
    QUALIFY count(sales_key) OVER (PARTITION BY sales_key) > 1)
  UNION ALL
  SELECT 'silver_fact_sales', 'unique', 'row_hash', count(row_hash) FROM (
    FROM silver_fact_sales
    QUALIFY count(row_hash) OVER (PARTITION BY row_hash) > 1)
  UNION ALL
  SELECT 'silver_fact_sales', 'foreign_key', 'product_line_key', count(product_line_key)
  FROM silver_fact_sales ANTI JOIN silver_dim_product_line USING (product_line_key)
  UNION ALL
  SELECT 'silver_fact_sales', 'foreign_key', 'branch_key', count(branch_key)
  FROM silver_fact_sales ANTI JOIN silver_dim_branch USING (branch_key)
)
SELECT *, violating_rows = 0 AS passed FROM findings
