WITH facts AS (FROM silver_fact_sales), branches AS (FROM silver_dim_branch)
SELECT *, NOT passed AND severity <> 'warning' AS blocks FROM ({{check_results}})
