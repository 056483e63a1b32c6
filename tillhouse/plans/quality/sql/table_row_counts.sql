FROM (
  SELECT 'bronze_sales_raw', count(*) FROM bronze_sales_raw
  UNION ALL SELECT 'silver_dim_product_line', count(*) FROM silver_dim_product_line
  UNION ALL SELECT 'silver_dim_branch', count(*) FROM silver_dim_branch
  UNION ALL SELECT 'silver_fact_sales', count(*) FROM silver_fact_sales
) AS counts(table_name, row_count)
