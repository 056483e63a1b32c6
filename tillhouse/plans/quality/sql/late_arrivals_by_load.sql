SELECT
  loaded_at,
  count(*) AS fact_count,
  count(*) FILTER (late) AS late_count,
  ifnull(sum(amount) FILTER (late), 0)::DOUBLE AS late_revenue,
  count(DISTINCT year_month) FILTER (late) AS late_months,
  max(make_timestamp(epoch_us(loaded_at))::DATE - txn_date) AS max_lag_days
FROM (
  SELECT *, txn_date < make_timestamp(epoch_us(previous))::DATE AS late
  FROM ({{exact_facts}})
  ASOF LEFT JOIN (SELECT DISTINCT loaded_at AS previous FROM silver_fact_sales)
    ON loaded_at > previous
)
GROUP BY ALL
