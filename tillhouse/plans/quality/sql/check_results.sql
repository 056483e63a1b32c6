-- The fifteen checks on relations `facts` and `branches`.
WITH flags AS ({{fact_flags}}),
observations(check_name, severity, observed) AS (
  VALUES
    ('tables_missing', 'fatal', 0::DOUBLE),
    ('bronze_rows', 'fatal', (SELECT count(*) FROM bronze_sales_raw)),
    ('fact_rows', 'fatal', (SELECT count(*) FROM facts)),
    ('product_line_rows', 'fatal', (SELECT count(*) FROM silver_dim_product_line)),
    ('duplicate_hashes', 'fatal',
      (SELECT count(*) FROM (FROM facts QUALIFY row_number() OVER (PARTITION BY row_hash) = 2))),
    ('fact_coverage', 'error', (SELECT count(*) FROM facts) / (
      SELECT nullif(count(DISTINCT row_hash), 0) FROM bronze_sales_raw
      WHERE txn_date || product_line || branch || city IS NOT NULL)),
    ('bad_dates', 'error', (SELECT count(*) FROM flags WHERE bad_date)),
    ('current_branches', 'error', (SELECT count(*) FROM branches WHERE is_current = 1)),
    ('multiple_current', 'error', (SELECT count(*) FROM (
      FROM branches WHERE is_current = 1
      QUALIFY row_number() OVER (PARTITION BY branch_code) = 2))),
    ('critical_nulls', 'error', (SELECT count(*) FROM flags WHERE critical_null)),
    ('orphan_product', 'error', (SELECT count(*) FROM flags WHERE orphan_product)),
    ('orphan_branch', 'error', (SELECT count(*) FROM flags WHERE orphan_branch)),
    ('negative_money', 'error', (SELECT count(*) FROM flags WHERE negative_money)),
    ('nonpositive_quantity', 'error', (SELECT count(*) FROM flags WHERE nonpositive_quantity)),
    ('rating_range', 'warning', (SELECT count(*) FROM flags WHERE bad_rating))
)
SELECT
  check_name,
  if(observed IS NULL, 'warning', severity) AS severity,
  observed,
  CASE
    WHEN check_name = 'fact_coverage' THEN ifnull(observed >= 0.98, false)
    WHEN check_name LIKE '%rows' OR check_name = 'current_branches' THEN observed > 0
    ELSE observed = 0
  END AS passed
FROM observations
