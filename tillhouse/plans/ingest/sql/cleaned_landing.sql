-- The cleaned records of all readable CSV files.
WITH cells AS (
  SELECT
    file_path,
    delivered_at,
    record[list_position(names, 'invoice_id')] AS invoice_id,
    record[list_position(names, 'branch')] AS branch,
    record[list_position(names, 'city')] AS city,
    record[list_position(names, 'customer_type')] AS customer_type,
    record[list_position(names, 'gender')] AS gender,
    record[list_position(names, 'product_line')] AS product_line,
    record[list_position(names, 'unit_price')] AS unit_price,
    record[list_position(names, 'quantity')] AS quantity,
    record[list_position(names, 'tax_5_percent')] AS tax_5_percent,
    record[list_position(names, 'total')] AS total,
    record[list_position(names, 'txn_date')] AS txn_date,
    record[list_position(names, 'txn_time')] AS txn_time,
    record[list_position(names, 'payment')] AS payment,
    record[list_position(names, 'cogs')] AS cogs,
    record[list_position(names, 'gross_margin_percentage')] AS gross_margin_percentage,
    record[list_position(names, 'gross_income')] AS gross_income,
    record[list_position(names, 'rating')] AS rating
  FROM (
    SELECT file_path, delivered_at, names, unnest(body) AS record
    FROM ({{parsed_csv_files}})
    WHERE readable
  )
)
FROM ({{cleaned_cells}})
