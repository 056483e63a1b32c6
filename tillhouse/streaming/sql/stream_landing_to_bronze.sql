SELECT
  file_path,
  count(*) AS record_count,
  count(*) - count(txn_date) AS undated_count,
  min(row_hash) AS min_hash,
  sum(amount)::DOUBLE AS revenue
FROM ({{cleaned_landing}})
GROUP BY ALL
