SELECT
  row_hash,
  count(*) AS copies,
  count(DISTINCT fact) AS distinct_rows,
  min(sales_key) AS kept_sales_key,
  sum(try_cast(total::VARCHAR AS DECIMAL(32, 4)))::DOUBLE AS revenue_before
FROM (
  SELECT
    * EXCLUDE (unit_price, tax_5_percent, total, cogs, gross_income, rating),
    list_filter(
      [COLUMNS('^(unit_price|tax_5_percent|total|cogs|gross_income|rating)$')],
      lambda value: isfinite(value)
    )[1] AS '\1'
  FROM migrated_fact_sales
) AS fact
WHERE row_hash IS NOT NULL
GROUP BY row_hash
HAVING count(*) > 1
