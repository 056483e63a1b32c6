SELECT
  branch_code,
  count(*) AS invoice_count,
  avg(line_count) AS avg_lines,
  avg(ifnull(value, 0))::DOUBLE AS avg_value,
  median(ifnull(value, 0)::DOUBLE) AS median_value,
  max(ifnull(value, 0))::DOUBLE AS max_value
FROM ({{invoice_values}})
GROUP BY ALL
