SELECT
  branch_code, invoice_id, sum(amount) AS value, count(*) AS line_count, min(txn_date) AS first_date
FROM ({{branch_facts}})
WHERE invoice_id IS NOT NULL
GROUP BY ALL
