SELECT
  record_id,
  delivered_at,
  row_hash,
  coalesce(fault, if(
    row_number() OVER (PARTITION BY delivered_at, row_hash, fault ORDER BY record_id) = 1,
    'accepted', 'repeated')) AS outcome
FROM (
  SELECT *, CASE
    WHEN fractional THEN 'fractional_quantity'
    WHEN txn_date IS NULL THEN 'undated'
    WHEN product_line IS NULL THEN 'no_product_line'
    WHEN branch IS NULL THEN 'no_branch'
  END AS fault
  FROM ({{cleaned_feed}})
)
