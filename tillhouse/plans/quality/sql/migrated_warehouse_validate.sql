WITH facts AS (FROM migrated_fact_sales), branches AS (FROM migrated_dim_branch)
FROM ({{check_results}})
