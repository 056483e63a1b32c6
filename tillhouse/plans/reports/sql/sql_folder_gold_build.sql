SELECT
  year_month,
  branch_code,
  product_line_name,
  sum(amount)::DOUBLE AS revenue,
  sum(earned)::DOUBLE AS gross_income,
  sum(quantity)::BIGINT AS units,
  revenue / nullif(units, 0) AS revenue_per_unit,
  100 * sum(earned)::DOUBLE / nullif(revenue, 0) AS margin_pct,
  100 * revenue / nullif(sum(sum(amount)) OVER (PARTITION BY year_month, branch_code), 0)::DOUBLE
    AS branch_month_pct
FROM ({{named_facts}})
GROUP BY year_month, branch_code, product_line_name
