SELECT
  branch,
  txn_date,
  count(*) AS transaction_count,
  round(sum(amount), 2)::DOUBLE AS day_revenue,
  round(sum(sum(amount)) OVER (PARTITION BY branch ORDER BY txn_date), 2)::DOUBLE AS running_revenue
FROM ({{first_arrivals}})
GROUP BY branch, txn_date
