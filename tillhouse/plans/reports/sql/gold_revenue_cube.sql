SELECT
  if(m IS NULL, '-', 'm') || if(b IS NULL, '-', 'b') || if(p IS NULL, '-', 'p') AS grain,
  ifnull(m, 'ALL') AS year_month,
  ifnull(b, 'ALL') AS branch_code,
  ifnull(p, 'ALL') AS product_line_name,
  count(*) AS transaction_count,
  count(DISTINCT invoice_id) AS invoice_count,
  sum(amount)::DOUBLE AS revenue,
  sum(earned)::DOUBLE AS gross_income
FROM (
  SELECT year_month AS m, branch_code AS b, product_line_name AS p, invoice_id, amount, earned
  FROM ({{named_facts}})
)
GROUP BY CUBE (m, b, p)
HAVING count(*) > 0
