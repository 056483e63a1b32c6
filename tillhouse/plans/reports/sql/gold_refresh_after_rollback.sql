WITH cut AS (SELECT TIMESTAMPTZ '2023-10-01 00:00:00+00' AS cut),
sales AS (
  SELECT
    year_month, branch_code, product_line_name, amount, corrected,
    try_cast(c.rating::VARCHAR AS DECIMAL(32, 4)) AS new_score,
    loaded_at < cut AND valid_from < cut AND p.created_at < cut AS stays
  FROM ({{exact_facts}})
  JOIN ({{fact_correction_merge}}) c USING (sales_key)
  JOIN silver_dim_branch USING (branch_key)
  JOIN silver_dim_product_line p USING (product_line_key), cut
),
moments AS (
  SELECT 'corrected' AS moment, true AS counts, corrected AS changed, * FROM sales
  UNION ALL
  SELECT 'rolled_back', stays, NOT stays, * FROM sales
)
SELECT
  moment, year_month, branch_code, product_line_name,
  count(*) FILTER (counts) AS transaction_count,
  (sum(amount) FILTER (counts))::DOUBLE AS revenue,
  (avg(new_score) FILTER (counts))::DOUBLE AS avg_rating,
  bool_or(changed) AS refreshed
FROM moments
GROUP BY ALL
HAVING transaction_count > 0
