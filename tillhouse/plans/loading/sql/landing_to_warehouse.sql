WITH {{landing_load}}
SELECT row_hash, invoice_id, product_line_name, branch_code, city, {{fact_values}}, loaded_at
FROM added
