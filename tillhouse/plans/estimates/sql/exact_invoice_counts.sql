-- The true counts that the invoice sketches estimate.
SELECT
  ['branch_month', 'branch', 'month', 'all'][grouping(b, m) + 1] AS grain,
  ifnull(b, 'ALL') AS branch_code,
  ifnull(m, 'ALL') AS year_month,
  count(*) AS transaction_count,
  count(DISTINCT invoice_id) AS invoices
FROM (SELECT branch_code AS b, year_month AS m, invoice_id FROM ({{branch_facts}}))
WHERE invoice_id IS NOT NULL
GROUP BY CUBE (b, m)
HAVING count(*) > 0
