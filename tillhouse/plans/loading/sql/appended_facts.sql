-- The appended facts without their keys, whose order is free.
SELECT *, (SELECT max(extracted_at) FROM bronze_sales_raw) AS loaded_at
FROM ({{resolved_staged_rows}}) ANTI JOIN (SELECT row_hash FROM silver_fact_sales) USING (row_hash)
