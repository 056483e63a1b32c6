records AS (
  FROM ({{cleaned_landing}}) WHERE file_path IN (SELECT chosen_path FROM ({{landing_file_pick}}))
),
on_file AS (FROM silver_dim_branch WHERE false),
stored AS (FROM silver_fact_sales WHERE false),
{{load_effects}}
