SELECT
  branch,
  count(*) AS eligible_rows,
  count(sales_key) AS loaded_rows,
  loaded_rows / eligible_rows AS coverage,
  loaded_rows * 100 >= eligible_rows * 98 AS passed,
  ifnull(sum(try_cast(total::VARCHAR AS DECIMAL(32, 4))) FILTER (sales_key IS NULL), 0)::DOUBLE
    AS missing_revenue
FROM bronze_sales_raw
LEFT JOIN (SELECT row_hash, sales_key FROM silver_fact_sales) USING (row_hash)
WHERE txn_date || product_line || branch || city IS NOT NULL
GROUP BY branch
