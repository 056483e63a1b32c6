WITH months AS (
  SELECT branch_code, year_month, round(sum(amount), 2)::DOUBLE AS revenue
  FROM ({{branch_facts}})
  WHERE is_current = 1
  GROUP BY ALL
)
SELECT this.*, earlier.revenue AS prev_month_revenue
FROM months this
ASOF LEFT JOIN months earlier
  ON this.branch_code = earlier.branch_code AND this.year_month > earlier.year_month
