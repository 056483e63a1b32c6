-- All sales after the incremental load, without their keys, whose order within a batch is free.
WITH {{feed_load}}
SELECT row_hash, invoice_id, product_line_name, branch_code, city, {{fact_values}}, loaded_at
FROM added
UNION ALL
SELECT * EXCLUDE (sales_key) FROM ({{sales_detail}})
