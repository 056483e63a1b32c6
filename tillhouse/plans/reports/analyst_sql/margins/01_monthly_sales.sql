-- Revenue, gross income and units by month, branch and product line. Amounts are added as decimals,
-- and those too large for a decimal as doubles beside them.
WITH by_keys AS (
  SELECT
    trunc(txn_date, 'month') AS month,
    branch_key,
    product_line_key,
    coalesce(sum(try_cast(total AS decimal(32, 4))), 0) AS takings,
    sum(CASE WHEN abs(total) < 1e28 THEN 0 WHEN abs(total) < double('inf') THEN total END) AS vast,
    coalesce(sum(try_cast(gross_income AS decimal(32, 4))), 0) AS income,
    sum(CASE WHEN abs(gross_income) < 1e28 THEN 0
      WHEN abs(gross_income) < double('inf') THEN gross_income END) AS vast_income,
    sum(CAST(quantity AS decimal(20, 0))) AS units
  FROM silver_fact_sales
  GROUP BY ALL
)
SELECT
  substring_index(string(month), '-', 2) AS year_month,
  branch_code,
  product_line_name,
  double(sum(takings)) + sum(vast) AS revenue,
  double(sum(income)) + sum(vast_income) AS gross_income,
  try_cast(sum(units) AS bigint) AS units
FROM by_keys
JOIN silver_dim_product_line USING (product_line_key)
JOIN silver_dim_branch USING (branch_key)
GROUP BY ALL;
