SELECT
  sales_key,
  branch_code,
  row_number() OVER ledger AS line_number,
  txn_date,
  total,
  (sum(ifnull(amount, 0)) OVER ledger)::DOUBLE AS running_revenue
FROM ({{branch_facts}})
WINDOW ledger AS (PARTITION BY branch_code ORDER BY txn_date, sales_key)
