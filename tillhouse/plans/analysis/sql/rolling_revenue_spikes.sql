WITH days AS (
  SELECT branch_code, txn_date, ifnull(sum(amount), 0) AS takings
  FROM ({{branch_facts}})
  GROUP BY ALL
),
lookback AS (
  SELECT day.*, ifnull(earlier.takings, 0) AS earlier
  FROM (SELECT *, unnest(range(29))::INTEGER AS back FROM days) day
  LEFT JOIN days earlier
    ON earlier.branch_code = day.branch_code AND earlier.txn_date = day.txn_date - back
)
SELECT
  branch_code,
  txn_date,
  takings::DOUBLE AS revenue,
  (sum(earlier) FILTER (back < 7))::DOUBLE AS revenue_7d,
  (avg(earlier) FILTER (back > 0))::DOUBLE AS baseline,
  (revenue - baseline) / nullif(stddev_pop(earlier) FILTER (back > 0), 0) AS z_score,
  ifnull(z_score > 3, false) AS is_spike
FROM lookback
GROUP BY branch_code, txn_date, takings
