SELECT
  min(sales_key) AS first_sales_key,
  invoice_id,
  branch_code,
  txn_date,
  count(*) AS fact_count,
  count(DISTINCT loaded_at) AS load_count,
  (sum(amount) FILTER (age = 1))::DOUBLE AS latest_total,
  (sum(amount) FILTER (age > 1))::DOUBLE AS superseded_total
FROM (
  SELECT *, rank() OVER (
    PARTITION BY invoice_id, branch_code, product_line_key, txn_date, txn_time
    ORDER BY loaded_at DESC) AS age
  FROM ({{branch_facts}})
  WHERE invoice_id IS NOT NULL
)
GROUP BY invoice_id, branch_code, product_line_key, txn_date, txn_time
HAVING load_count > 1
