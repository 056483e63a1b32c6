-- The raw records of a relation `cells`, typed and hashed.
WITH present AS (
  SELECT
    * EXCLUDE (invoice_id, branch, city, customer_type, gender, product_line, txn_time, payment,
      unit_price, quantity, tax_5_percent, total, cogs, gross_margin_percentage, gross_income,
      rating, txn_date),
    list_filter(
      [COLUMNS('^(invoice_id|branch|city|customer_type|gender|product_line|txn_time|payment)$')],
      lambda cell: cell NOT IN ({{missing_markers}})
    )[1] AS '\1',
    list_filter(
      [try_cast(regexp_extract(
        COLUMNS('^(unit_price|quantity|tax_5_percent|total|cogs|gross_.*|rating)$'),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)],
      lambda value: isfinite(value)
    )[1] AS '\1',
    CASE
      WHEN txn_date LIKE '0000-%' OR txn_date LIKE '%/0000' THEN NULL
      WHEN txn_date ~ '\d{1,2}/\d{1,2}/\d{4}' THEN try_strptime(txn_date, '%m/%d/%Y')::DATE
      WHEN txn_date ~ '\d{4}-\d\d-\d\d' THEN try_cast(txn_date AS DATE)
    END AS txn_date
  FROM cells
)
SELECT
  * REPLACE (if(quantity = floor(quantity), try_cast(quantity AS BIGINT), NULL) AS quantity),
  quantity IS NOT NULL AND (quantity <> floor(quantity) OR try_cast(quantity AS BIGINT) IS NULL)
    AS fractional,
  try_cast(total::VARCHAR AS DECIMAL(32, 4)) AS amount,
  sha256(concat_ws('|',
    coalesce(invoice_id, 'nan'), coalesce(branch, 'nan'), coalesce(product_line, 'nan'),
    coalesce(txn_date::VARCHAR, '<NA>'), coalesce(txn_time, 'nan'),
    CASE
      WHEN total IS NULL THEN 'nan'
      WHEN total::VARCHAR LIKE '%e-%' THEN rtrim(total::VARCHAR::DECIMAL(38, 37)::VARCHAR, '0')
      WHEN total::VARCHAR LIKE '%e+%' THEN total::VARCHAR::DECIMAL(38, 1)::VARCHAR
      ELSE total::VARCHAR
    END)) AS row_hash
FROM present
