SELECT DISTINCT
  branch_code,
  txn_date,
  round(sum(amount) OVER (PARTITION BY branch_code, txn_date), 2)::DOUBLE AS day_revenue,
  round(sum(amount) OVER (PARTITION BY branch_code ORDER BY txn_date), 2)::DOUBLE AS running_revenue
FROM ({{branch_facts}})
WHERE is_current = 1
