WITH {{staged_load}},
facts AS (
  SELECT branch_code, valid_from, amount, false AS is_new FROM ({{branch_facts}})
  UNION ALL
  SELECT branch_code, valid_from, amount, true FROM added
)
SELECT
  branch_code, valid_from, city, valid_to, is_current,
  count(is_new) AS fact_count,
  count(*) FILTER (is_new) AS new_fact_count,
  sum(amount)::DOUBLE AS revenue
FROM branches_after LEFT JOIN facts USING (branch_code, valid_from)
GROUP BY ALL
