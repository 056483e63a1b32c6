SELECT
  product_line_name,
  (SELECT count(*) FROM bronze_sales_raw WHERE product_line = product_line_name) AS staged_rows,
  count(sales_key) AS fact_rows,
  count(DISTINCT city) FILTER (is_current = 1) AS current_cities,
  sum(amount)::DOUBLE AS revenue
FROM silver_dim_product_line
LEFT JOIN ({{exact_facts}}) USING (product_line_key)
LEFT JOIN silver_dim_branch USING (branch_key)
GROUP BY product_line_name
