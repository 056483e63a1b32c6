-- Each branch's three best-selling product lines since it last moved, with their share of its
-- revenue. Lines with equal revenue share a place.
WITH by_keys AS (
  SELECT
    branch_key,
    product_line_key,
    coalesce(sum(try_cast(total AS decimal(32, 4))), 0) AS takings,
    -- Totals too large for a decimal are added as doubles.
    sum(CASE WHEN abs(total) < 1e28 THEN 0 WHEN abs(total) < double('inf') THEN total END) AS vast
  FROM silver_fact_sales
  GROUP BY ALL
),
by_names AS (
  SELECT branch_code, product_line_name, round(sum(takings), 2) AS takings, sum(vast) AS vast
  FROM by_keys
  JOIN silver_dim_product_line USING (product_line_key)
  JOIN silver_dim_branch USING (branch_key)
  WHERE is_current = 1
  GROUP BY ALL
),
placed AS (
  SELECT
    *,
    double(takings) + vast AS revenue,
    dense_rank() OVER (PARTITION BY branch_code ORDER BY vast DESC NULLS LAST, takings DESC) AS place,
    sum(takings) OVER (PARTITION BY branch_code) AS all_takings,
    sum(vast) OVER (PARTITION BY branch_code) AS all_vast
  FROM by_names
)
SELECT
  branch_code,
  product_line_name,
  revenue,
  bigint(place) AS rev_rank,
  IF(
    vast = 0 AND all_vast = 0,
    -- Whole thousandths of a percent, cut off, so that the share is rounded only once.
    double(round((takings * 100000 div nullif(all_takings, 0)) * 0.001, 2)),
    round(try_divide(100 * revenue, double(all_takings) + all_vast), 2)
  ) AS branch_revenue_pct
FROM placed
WHERE place <= 3
ORDER BY branch_code, rev_rank, product_line_name;
