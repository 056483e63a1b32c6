-- Each row of a relation `facts` with the rules it breaks, given a relation `branches`.
SELECT
  sales_key,
  row_hash,
  ifnull(NOT regexp_full_match(txn_date::VARCHAR, '.{4}-..-..', 's'), false) AS bad_date,
  row_hash IS NULL OR product_line_key IS NULL OR branch_key IS NULL OR txn_date IS NULL
    OR loaded_at IS NULL AS critical_null,
  NOT EXISTS (FROM silver_dim_product_line WHERE product_line_key = f.product_line_key)
    AS orphan_product,
  NOT EXISTS (FROM branches WHERE branch_key = f.branch_key) AS orphan_branch,
  len([v FOR v IN [unit_price, tax_5_percent, total, cogs, gross_income] IF isfinite(v) AND v < 0])
    > 0 AS negative_money,
  ifnull(quantity < 1, false) AS nonpositive_quantity,
  ifnull(isfinite(rating) AND abs(rating - 5) > 5, false) AS bad_rating
FROM facts f
