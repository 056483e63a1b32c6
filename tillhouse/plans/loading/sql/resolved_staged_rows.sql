SELECT row_hash, invoice_id, product_line_key, branch_key, {{fact_values}}
FROM bronze_sales_raw
JOIN silver_dim_product_line ON product_line = product_line_name
JOIN ({{current_branches}}) ON branch = branch_code
WHERE txn_date IS NOT NULL
