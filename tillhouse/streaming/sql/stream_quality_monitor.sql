SELECT
  delivered_at,
  count(*) AS record_count,
  count(*) FILTER (arrival > 1) AS seen_before,
  count(*) - count(txn_date || product_line || branch || city) AS ineligible,
  count(*) FILTER (least(unit_price, tax_5_percent, total, cogs, gross_income) < 0)
    AS negative_money,
  count(*) FILTER (quantity < 1) AS nonpositive_quantity,
  count(*) FILTER (abs(rating - 5) > 5) AS bad_rating,
  CASE
    WHEN negative_money > 0 OR nonpositive_quantity > 0 THEN 'error'
    WHEN bad_rating > 0 THEN 'warning'
    ELSE 'ok'
  END AS status
FROM (
  SELECT *, row_number() OVER (PARTITION BY row_hash ORDER BY delivered_at, record_id) AS arrival
  FROM ({{cleaned_feed}})
)
GROUP BY delivered_at
