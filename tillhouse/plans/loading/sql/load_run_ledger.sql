WITH {{feed_load}},
new_lines AS (
  SELECT min(delivered_at) AS since
  FROM sound ANTI JOIN silver_dim_product_line ON product_line = product_line_name
  WHERE product_line IS NOT NULL
  GROUP BY product_line
),
counts AS (
  SELECT
    *,
    (SELECT count(*) FROM sound WHERE delivered_at = b.delivered_at AND txn_date IS NULL)
      AS undated,
    (SELECT count(*) FROM loadable WHERE delivered_at = b.delivered_at) AS usable,
    (SELECT count(*) FROM added WHERE delivered_at = b.delivered_at) AS inserted,
    (SELECT count(*) FROM added WHERE delivered_at <= b.delivered_at) AS inserted_so_far
  FROM ({{batch_faults}}) b
)
SELECT
  delivered_at,
  if(accepted, 'loaded', 'refused') AS status,
  record_count,
  undated,
  if(accepted, record_count - undated - usable, 0) AS rejected,
  usable - inserted AS already_loaded,
  inserted,
  (SELECT count(*) FROM new_lines WHERE since = delivered_at) AS new_product_lines,
  (SELECT count(*) FROM versions WHERE since = delivered_at) AS opened_versions,
  (SELECT count(city_before) FROM versions WHERE since = delivered_at) AS closed_versions,
  (SELECT count(*) FROM stored) + inserted_so_far AS fact_rows
FROM counts
