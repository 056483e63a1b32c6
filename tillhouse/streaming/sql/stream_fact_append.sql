SELECT
  row_hash, record_id, invoice_id, product_line_key, branch_key, {{fact_values}},
  delivered_at AS loaded_at
FROM ({{cleaned_feed}})
JOIN silver_dim_product_line ON product_line = product_line_name
JOIN ({{current_branches}}) ON branch = branch_code
ANTI JOIN (SELECT row_hash FROM silver_fact_sales) USING (row_hash)
WHERE txn_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY delivered_at, record_id) = 1
