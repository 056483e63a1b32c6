FROM silver_dim_branch
WHERE is_current = 1
QUALIFY branch_key = max(branch_key) OVER (PARTITION BY branch_code)
