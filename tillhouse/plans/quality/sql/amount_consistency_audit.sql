SELECT sales_key, txn_date, COLUMNS('_gap$')::DOUBLE
FROM (
  SELECT
    sales_key,
    txn_date,
    cogs - unit_price * quantity AS cogs_gap,
    tax_5_percent - 0.05 * cogs AS tax_gap,
    total - cogs - tax_5_percent AS total_gap
  FROM (
    SELECT
      sales_key, txn_date, quantity,
      try_cast(COLUMNS('unit_price|cogs|tax_5_percent|total')::VARCHAR AS DECIMAL(32, 4))
    FROM silver_fact_sales
  )
)
WHERE greatest(abs(cogs_gap), abs(tax_gap), abs(total_gap)) > 0.01
