WITH sides AS (
  SELECT * REPLACE (txn_date::VARCHAR AS txn_date), true AS is_source FROM silver_fact_sales
  UNION ALL BY NAME
  SELECT *, false AS is_source FROM migrated_fact_sales
),
comparable AS (
  SELECT
    sales_key, is_source, txn_date,
    [try_cast(value::VARCHAR AS DECIMAL(32, 4))
      FOR value IN [total, unit_price, tax_5_percent, cogs, gross_income, rating]] AS amounts,
    (row_hash, invoice_id, product_line_key, branch_key, txn_date, txn_time, quantity, payment,
      customer_type, gender, loaded_at) AS others
  FROM sides
),
by_key AS (
  SELECT
    max(txn_date[:7]) FILTER (is_source) AS month,
    count(*) FILTER (is_source) AS ours,
    count(*) FILTER (NOT is_source) AS theirs,
    count(DISTINCT (amounts, others)) AS variants,
    sum(amounts[1]) FILTER (is_source) AS our_revenue,
    sum(amounts[1]) FILTER (NOT is_source) AS their_revenue
  FROM comparable
  GROUP BY sales_key
)
SELECT
  ifnull(month, 'none') AS year_month,
  CASE
    WHEN ours = 0 THEN 'extra'
    WHEN theirs = 0 THEN 'missing'
    WHEN theirs > 1 THEN 'repeated'
    WHEN variants = 1 THEN 'same'
    ELSE 'changed'
  END AS status,
  sum(ours)::BIGINT AS source_rows,
  sum(theirs)::BIGINT AS migrated_rows,
  ifnull(sum(our_revenue), 0)::DOUBLE AS source_revenue,
  ifnull(sum(their_revenue), 0)::DOUBLE AS migrated_revenue
FROM by_key
GROUP BY ALL
