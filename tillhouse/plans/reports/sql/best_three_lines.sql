-- Each branch's top product lines in a relation `sales`.
SELECT
  branch_code,
  product_line_name,
  cents / 100 AS revenue,
  dense_rank() OVER (PARTITION BY branch_code ORDER BY cents DESC) AS rev_rank,
  sign(cents) * sign(whole) * ((20000 * abs(cents) + abs(whole)) // nullif(2 * abs(whole), 0)) / 100
    AS branch_revenue_pct
FROM (
  SELECT *, sum(cents) OVER (PARTITION BY branch_code) AS whole
  FROM (
    SELECT branch_code, product_line_name, (round(sum(amount), 2) * 100)::HUGEINT AS cents
    FROM sales
    GROUP BY ALL
  )
)
QUALIFY rev_rank <= 3
