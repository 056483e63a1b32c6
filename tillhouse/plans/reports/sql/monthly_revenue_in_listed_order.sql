-- The monthly report, with its running total taken in the order in which the rows are listed.
SELECT
  year_month,
  branch_code,
  city,
  product_line_name,
  sum(amount)::DOUBLE AS revenue,
  rank() OVER (PARTITION BY year_month, branch_code ORDER BY sum(amount) DESC)
    AS product_rank_in_branch_month,
  (sum(sum(amount)) OVER (
    PARTITION BY branch_code ORDER BY year_month, sum(amount) DESC, product_line_name, city
  ))::DOUBLE AS running_revenue_in_branch
FROM ({{named_facts}})
GROUP BY year_month, branch_code, city, product_line_name
