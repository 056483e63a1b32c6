SELECT
  year_month,
  count(*) AS fact_count,
  count(DISTINCT loaded_at) AS load_count,
  min(txn_date) AS first_date,
  max(txn_date) AS last_date,
  min(row_hash) AS min_hash,
  max(row_hash) AS max_hash,
  sum(amount)::DOUBLE AS revenue
FROM ({{exact_facts}})
GROUP BY ALL
