WITH {{feed_load}}
SELECT
  loaded_at, branch_code, city, valid_from,
  count(*) AS fact_count,
  count(DISTINCT product_line) AS product_lines,
  sum(amount)::DOUBLE AS revenue
FROM added
GROUP BY ALL
