FROM ({{exact_facts}}) JOIN silver_dim_branch USING (branch_key)
