-- The dimension without its keys, whose order among the new rows is free.
SELECT product_line_name, created_at FROM silver_dim_product_line
UNION
SELECT product_line, (SELECT max(extracted_at) FROM bronze_sales_raw)
FROM bronze_sales_raw ANTI JOIN silver_dim_product_line ON product_line = product_line_name
WHERE product_line IS NOT NULL
