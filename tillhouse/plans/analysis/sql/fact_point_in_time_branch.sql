SELECT
  sales_key,
  branch_code,
  txn_date,
  f.branch_key AS loaded_branch_key,
  v.branch_key AS dated_branch_key,
  v.city AS dated_city,
  f.branch_key <> v.branch_key AS rekeyed
FROM ({{branch_facts}}) f JOIN silver_dim_branch v USING (branch_code)
QUALIFY 1 = row_number() OVER (
  PARTITION BY sales_key
  ORDER BY if(make_timestamp(epoch_us(v.valid_from))::DATE <= txn_date, v.valid_from, NULL) DESC,
    v.valid_from)
