WITH raw AS (
  FROM till_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    txn_date, quantity, unit_price, tax_5_percent, total, cogs, gross_margin_percentage,
    gross_income, rating))
),
parsed AS (
  UNPIVOT (SELECT record_id, COLUMNS(* EXCLUDE (record_id))::VARCHAR FROM ({{cleaned_feed}}))
  ON COLUMNS(* EXCLUDE (record_id)) INTO NAME column_name VALUE value
),
judged AS (
  SELECT
    *,
    cell IS NULL OR cell IN ({{missing_markers}}) AS missing,
    count(*) OVER (PARTITION BY delivered_at, column_name, cell) AS uses
  FROM raw LEFT JOIN parsed USING (record_id, column_name)
)
SELECT
  delivered_at,
  column_name,
  count(*) FILTER (missing) AS missing_count,
  count(*) FILTER (NOT missing AND value IS NULL) AS unparsed_count,
  count(value) AS parsed_count,
  first(cell ORDER BY uses DESC, cell) FILTER (NOT missing AND value IS NULL) AS top_unparsed
FROM judged
GROUP BY ALL
