SELECT product_line_name, avg(score)::DOUBLE AS avg_rating, count(*) AS transaction_count
FROM ({{exact_facts}}) JOIN silver_dim_product_line USING (product_line_key)
GROUP BY ALL
