-- Every product line, sold or not: its staged rows, its facts and revenue, and the number of
-- cities in which current branches have sold it.
WITH staged AS (
  SELECT product_line AS product_line_name, count(*) AS staged_rows
  FROM bronze_sales_raw
  GROUP BY ALL
),
by_version AS (
  SELECT
    product_line_key,
    branch_key,
    count(*) AS fact_rows,
    coalesce(sum(try_cast(total AS decimal(32, 4))), 0) AS revenue,
    -- Totals too large for a decimal are added as doubles.
    sum(CASE WHEN abs(total) < 1e28 THEN 0 WHEN abs(total) < double('inf') THEN total END) AS vast
  FROM silver_fact_sales
  GROUP BY ALL
),
sold AS (
  SELECT
    product_line_key,
    sum(fact_rows) AS fact_rows,
    count(DISTINCT IF(is_current = 1, city, NULL)) AS current_cities,
    double(sum(revenue)) + sum(vast) AS revenue
  FROM by_version
  LEFT JOIN silver_dim_branch USING (branch_key)
  GROUP BY ALL
)
SELECT
  product_line_name,
  coalesce(staged_rows, 0) AS staged_rows,
  coalesce(fact_rows, 0) AS fact_rows,
  coalesce(current_cities, 0) AS current_cities,
  revenue
FROM silver_dim_product_line
LEFT JOIN staged USING (product_line_name)
LEFT JOIN sold USING (product_line_key);
