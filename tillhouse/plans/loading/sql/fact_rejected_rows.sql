SELECT
  row_hash,
  CASE
    WHEN txn_date IS NULL THEN 'undated'
    WHEN NOT line_known AND NOT branch_known THEN 'unknown_both'
    WHEN NOT line_known THEN 'unknown_product_line'
    WHEN NOT branch_known THEN 'unknown_branch'
  END AS reason,
  branch, product_line, txn_date, total
FROM (
  SELECT
    *,
    EXISTS (FROM silver_dim_product_line WHERE product_line_name = product_line) AS line_known,
    EXISTS (FROM silver_dim_branch WHERE branch_code = branch AND is_current = 1) AS branch_known
  FROM bronze_sales_raw
)
WHERE reason IS NOT NULL
