WITH sales AS (
  SELECT amount, quantity, rating FROM ({{exact_facts}})
  UNION ALL
  SELECT amount, quantity, rating
  FROM ({{first_arrivals}}) ANTI JOIN (SELECT row_hash FROM silver_fact_sales) USING (row_hash)
)
FROM ({{headline_figures}})
