SELECT
  * EXCLUDE (part, whole),
  sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)) / 1e4
    AS sales_share
FROM (
  SELECT
    ifnull(customer_type, 'Unknown') AS customer_type,
    count(*) AS transaction_count,
    sum(amount)::DOUBLE AS total_sales,
    avg(amount)::DOUBLE AS avg_transaction_value,
    (sum(amount) * 10000)::HUGEINT AS part,
    (sum(sum(amount)) OVER () * 10000)::HUGEINT AS whole
  FROM ({{exact_facts}})
  GROUP BY 1
)
