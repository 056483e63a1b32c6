SELECT
  branch_code,
  isodow(txn_date)::INTEGER AS weekday,
  CASE
    WHEN clock.half = '' AND hour <= 23 THEN hour
    WHEN clock.half = 'AM' AND hour BETWEEN 1 AND 12 THEN hour % 12
    WHEN clock.half = 'PM' AND hour BETWEEN 1 AND 12 THEN hour % 12 + 12
    ELSE -1
  END AS sale_hour,
  count(*) AS transaction_count,
  sum(amount)::DOUBLE AS revenue
FROM (
  SELECT
    *,
    regexp_extract(txn_time, '^(\d\d?):[0-5]\d(?::[0-5]\d)?(?: (AM|PM))?$', ['hour', 'half'])
      AS clock,
    try_cast(clock['hour'] AS INTEGER) AS hour
  FROM ({{branch_facts}})
)
GROUP BY ALL
