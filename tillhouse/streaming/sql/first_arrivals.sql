-- The first record of each hash in the feed, if it is a usable sale.
FROM (
  FROM ({{cleaned_feed}})
  QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY delivered_at, record_id) = 1
)
WHERE txn_date IS NOT NULL AND branch IS NOT NULL AND product_line IS NOT NULL
