SELECT
  branch_key, branch_code, city, valid_from,
  if(valid_to >= cut, NULL, valid_to) AS valid_to,
  if(b.valid_to >= cut, 1, is_current) AS is_current,
  (SELECT count(*) FROM silver_fact_sales WHERE branch_key = b.branch_key AND loaded_at < cut)
    AS fact_count,
  (SELECT sum(amount) FROM ({{exact_facts}}) WHERE branch_key = b.branch_key AND loaded_at < cut)
    ::DOUBLE AS revenue
FROM (SELECT *, TIMESTAMPTZ '2023-10-01 00:00:00+00' AS cut FROM silver_dim_branch) b
WHERE valid_from < cut
