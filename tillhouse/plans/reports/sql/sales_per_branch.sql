SELECT
  branch_code, city, sum(lines)::BIGINT AS transaction_count, count(invoice_id) AS invoice_count
FROM (SELECT branch_code, city, invoice_id, count(*) AS lines FROM ({{branch_facts}}) GROUP BY ALL)
GROUP BY ALL
