SELECT
  sales_key,
  row_hash,
  f.total,
  if(record_id IS NULL, f.unit_price, r.unit_price) AS unit_price,
  if(record_id IS NULL, f.quantity, r.quantity) AS quantity,
  if(record_id IS NULL, f.tax_5_percent, r.tax_5_percent) AS tax_5_percent,
  if(record_id IS NULL, f.cogs, r.cogs) AS cogs,
  if(record_id IS NULL, f.gross_income, r.gross_income) AS gross_income,
  if(record_id IS NULL, f.rating, r.rating) AS rating,
  if(record_id IS NULL, f.payment, r.payment) AS payment,
  if(record_id IS NULL, f.customer_type, r.customer_type) AS customer_type,
  if(record_id IS NULL, f.gender, r.gender) AS gender,
  record_id IS NOT NULL AND (
    try_cast(f.unit_price::VARCHAR AS DECIMAL(32, 4))
      IS DISTINCT FROM try_cast(r.unit_price::VARCHAR AS DECIMAL(32, 4))
    OR f.quantity IS DISTINCT FROM r.quantity
    OR try_cast(f.tax_5_percent::VARCHAR AS DECIMAL(32, 4))
      IS DISTINCT FROM try_cast(r.tax_5_percent::VARCHAR AS DECIMAL(32, 4))
    OR try_cast(f.cogs::VARCHAR AS DECIMAL(32, 4))
      IS DISTINCT FROM try_cast(r.cogs::VARCHAR AS DECIMAL(32, 4))
    OR try_cast(f.gross_income::VARCHAR AS DECIMAL(32, 4))
      IS DISTINCT FROM try_cast(r.gross_income::VARCHAR AS DECIMAL(32, 4))
    OR try_cast(f.rating::VARCHAR AS DECIMAL(32, 4))
      IS DISTINCT FROM try_cast(r.rating::VARCHAR AS DECIMAL(32, 4))
    OR f.payment IS DISTINCT FROM r.payment
    OR f.customer_type IS DISTINCT FROM r.customer_type
    OR f.gender IS DISTINCT FROM r.gender
  ) AS corrected
FROM silver_fact_sales f
LEFT JOIN (
  FROM ({{cleaned_feed}})
  QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY delivered_at DESC, record_id DESC) = 1
) r USING (row_hash)
