SELECT
  branch_code,
  count(DISTINCT branch_key) AS version_count,
  count(DISTINCT city) AS city_count,
  count(sales_key) FILTER (is_current <> 1) AS hidden_facts,
  ifnull(sum(amount) FILTER (is_current = 1), 0)::DOUBLE AS shown_revenue,
  ifnull(sum(amount) FILTER (is_current <> 1), 0)::DOUBLE AS hidden_revenue,
  hidden_revenue / nullif(sum(amount), 0) AS hidden_share
FROM silver_dim_branch LEFT JOIN ({{exact_facts}}) USING (branch_key)
GROUP BY branch_code
