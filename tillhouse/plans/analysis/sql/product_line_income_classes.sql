SELECT
  branch_code,
  product_line_name,
  earned::DOUBLE AS income,
  sum(earned) OVER ranking / sum(earned) OVER branch AS cumulative_share,
  CASE
    WHEN 100 * (sum(earned) OVER ranking - earned) < 80 * sum(earned) OVER branch THEN 'A'
    WHEN 100 * (sum(earned) OVER ranking - earned) < 95 * sum(earned) OVER branch THEN 'B'
    ELSE 'C'
  END AS income_class
FROM (
  SELECT branch_code, product_line_name, sum(earned) AS earned FROM ({{named_facts}}) GROUP BY ALL
)
WHERE earned > 0
WINDOW
  branch AS (PARTITION BY branch_code),
  ranking AS (PARTITION BY branch_code ORDER BY earned DESC, product_line_name)
