FROM ({{branch_facts}}) JOIN silver_dim_product_line USING (product_line_key)
