WITH facts AS (FROM migrated_fact_sales), branches AS (FROM migrated_dim_branch)
FROM ({{fact_flags}})
WHERE bad_date OR critical_null OR orphan_product OR orphan_branch OR negative_money
  OR nonpositive_quantity OR bad_rating
