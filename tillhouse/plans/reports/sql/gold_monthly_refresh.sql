SELECT
  year_month,
  branch_code,
  product_line_name,
  count(*) AS transaction_count,
  sum(amount)::DOUBLE AS revenue,
  avg(score)::DOUBLE AS avg_rating,
  bool_or(loaded_at = (SELECT max(loaded_at) FROM silver_fact_sales)) AS refreshed
FROM ({{named_facts}})
GROUP BY ALL
