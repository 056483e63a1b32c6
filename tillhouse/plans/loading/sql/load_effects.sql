-- Relations that say what loading the cleaned `records` does to a warehouse whose current branch
-- versions are `on_file` and whose facts are `stored`.
sound AS ({{sound_records}}),
cities AS (
  SELECT branch_code, city, valid_from, '-infinity'::TIMESTAMPTZ AS since FROM on_file
  UNION
  SELECT branch, city, delivered_at, delivered_at FROM sound
  WHERE branch IS NOT NULL AND city IS NOT NULL
),
versions AS (
  SELECT *, lag(city) OVER (PARTITION BY branch_code ORDER BY since) AS city_before
  FROM cities
  QUALIFY city IS DISTINCT FROM city_before
),
loadable AS (
  SELECT
    sound.* EXCLUDE (city),
    versions.*,
    product_line AS product_line_name,
    delivered_at AS loaded_at
  FROM sound JOIN versions ON branch = branch_code AND since <= delivered_at
  WHERE txn_date IS NOT NULL AND product_line IS NOT NULL
  QUALIFY since = max(since) OVER (PARTITION BY branch_code, delivered_at)
),
added AS (
  FROM loadable ANTI JOIN stored USING (row_hash)
  QUALIFY delivered_at = min(delivered_at) OVER (PARTITION BY row_hash)
)
