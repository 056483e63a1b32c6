-- The facts with their total, rating and gross income as decimals.
SELECT
  *,
  strftime(txn_date, '%Y-%m') AS year_month,
  try_cast(total::VARCHAR AS DECIMAL(32, 4)) AS amount,
  try_cast(rating::VARCHAR AS DECIMAL(32, 4)) AS score,
  try_cast(gross_income::VARCHAR AS DECIMAL(32, 4)) AS earned
FROM silver_fact_sales
