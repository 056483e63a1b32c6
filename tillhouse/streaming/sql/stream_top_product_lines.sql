SELECT *, dense_rank() OVER (PARTITION BY branch ORDER BY revenue DESC) AS rev_rank
FROM (
  SELECT branch, product_line, round(sum(amount), 2)::DOUBLE AS revenue
  FROM ({{first_arrivals}})
  GROUP BY ALL
)
QUALIFY rev_rank <= 3
