WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY name) AS baskets
  FROM (
    SELECT DISTINCT invoice_id, product_line_name AS name
    FROM silver_fact_sales JOIN silver_dim_product_line USING (product_line_key)
    WHERE invoice_id IS NOT NULL
  )
)
SELECT
  a.name AS line_a,
  b.name AS line_b,
  count(*) AS pair_baskets,
  a.baskets AS baskets_a,
  b.baskets AS baskets_b,
  count(*) * (SELECT count(DISTINCT invoice_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.invoice_id = b.invoice_id AND a.name < b.name
GROUP BY a.name, b.name, a.baskets, b.baskets
