records AS ({{cleaned_feed}}),
on_file AS ({{current_branches}}),
stored AS (FROM silver_fact_sales),
{{load_effects}}
