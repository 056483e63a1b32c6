-- Three ratios for each row of the table that the file before this one builds. A month can net to
-- zero, so run this where dividing by zero gives null.
WITH with_branch_revenue AS (
  SELECT
    *,
    double(coalesce(sum(try_cast(revenue AS decimal(32, 4))) OVER branch_month, 0))
      + sum(IF(abs(revenue) < 1e28, 0, revenue)) OVER branch_month AS branch_revenue
  FROM monthly_sales
  WINDOW branch_month AS (PARTITION BY year_month, branch_code)
)
SELECT
  * EXCEPT (branch_revenue),
  revenue / units AS revenue_per_unit,
  100 * gross_income / revenue AS margin_pct,
  100 * revenue / branch_revenue AS branch_month_pct
FROM with_branch_revenue;
