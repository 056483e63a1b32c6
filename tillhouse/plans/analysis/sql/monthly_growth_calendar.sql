WITH sales AS ({{branch_facts}}),
calendar AS (
  SELECT branch_code, unnest(generate_series(opened, closed, INTERVAL 1 MONTH)) AS month
  FROM (
    SELECT branch_code, date_trunc('month', min(txn_date)) AS opened, max(txn_date) AS closed
    FROM sales
    GROUP BY ALL
  )
),
months AS (
  SELECT branch_code, month, year_month, ifnull(sum(amount), 0) AS takings
  FROM (SELECT *, strftime(month, '%Y-%m') AS year_month FROM calendar)
  LEFT JOIN sales USING (branch_code, year_month)
  GROUP BY ALL
)
SELECT
  branch_code,
  year_month,
  takings::DOUBLE AS revenue,
  (sum(takings) OVER (PARTITION BY branch_code, year(month) ORDER BY month))::DOUBLE
    AS year_to_date,
  (SELECT m.takings / takings - 1 FROM months
    WHERE branch_code = m.branch_code AND month = m.month - INTERVAL 1 MONTH AND takings > 0)
    AS month_growth,
  (SELECT m.takings / takings - 1 FROM months
    WHERE branch_code = m.branch_code AND month = m.month - INTERVAL 1 YEAR AND takings > 0)
    AS year_growth
FROM months m
