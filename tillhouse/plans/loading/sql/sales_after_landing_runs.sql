-- All sales, without their keys, after loading the landing folder before and after its last delivery.
WITH runs AS (
  SELECT 1 AS run, * FROM landing_files WHERE delivered_at < (SELECT max(delivered_at) FROM landing_files)
  UNION ALL
  SELECT 2, * FROM landing_files
),
taken AS (
  SELECT first(file_path ORDER BY strlen(file_text) DESC, file_path) AS file_path
  FROM runs
  WHERE file_path LIKE '%.csv'
  GROUP BY run, split_part(file_path, '/', 1)
),
records AS (FROM ({{cleaned_landing}}) WHERE file_path IN (FROM taken)),
on_file AS ({{current_branches}}),
stored AS (FROM silver_fact_sales),
{{load_effects}}
SELECT row_hash, invoice_id, product_line_name, branch_code, city, {{fact_values}}, loaded_at
FROM added
UNION ALL
SELECT * EXCLUDE (sales_key) FROM ({{sales_detail}})
