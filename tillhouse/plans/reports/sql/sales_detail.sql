SELECT
  row_hash, sales_key, invoice_id, product_line_name, branch_code, city, {{fact_values}}, loaded_at
FROM silver_fact_sales
LEFT JOIN silver_dim_product_line USING (product_line_key)
LEFT JOIN silver_dim_branch USING (branch_key)
