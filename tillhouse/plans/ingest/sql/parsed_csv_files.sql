-- Each CSV file's header, the column that each header cell names, its records and its faults.
WITH spellings(spelling, name) AS (
  VALUES
    ('Invoice ID', 'invoice_id'), ('Branch', 'branch'), ('City', 'city'),
    ('Customer type', 'customer_type'), ('Gender', 'gender'), ('Product line', 'product_line'),
    ('Unit price', 'unit_price'), ('Quantity', 'quantity'), ('Tax 5%', 'tax_5_percent'),
    ('Total', 'total'), ('Sales', 'total'), ('Date', 'txn_date'), ('Time', 'txn_time'),
    ('Payment', 'payment'), ('cogs', 'cogs'),
    ('gross margin percentage', 'gross_margin_percentage'), ('gross income', 'gross_income'),
    ('Rating', 'rating')
),
vocabulary AS (
  SELECT map(list(spelling), list(name)) AS meaning, list(DISTINCT name ORDER BY name) AS wanted
  FROM (FROM spellings UNION SELECT replace(name, 'txn_', ''), name FROM spellings)
),
split AS (
  SELECT file_path, delivered_at, [
    [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
      FOR cell IN regexp_extract_all(
        ',' || regexp_replace(record, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)]
    FOR record IN regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^"\n])+')
    IF record <> chr(13)
  ] AS lines
  FROM landing_files
  WHERE file_path LIKE '%.csv'
),
named AS (
  SELECT
    file_path,
    delivered_at,
    coalesce(lines[1], []) AS header,
    lines[2:] AS body,
    (SELECT meaning FROM vocabulary) AS meaning,
    (SELECT wanted FROM vocabulary) AS wanted
  FROM split
),
counted AS (SELECT *, [meaning[cell] FOR cell IN header] AS names FROM named)
SELECT
  *,
  [name FOR name IN wanted IF len([n FOR n IN names IF n = name]) = 0] AS missing,
  [name FOR name IN wanted IF len([n FOR n IN names IF n = name]) > 1] AS doubled,
  [cell FOR cell IN header IF meaning[cell] IS NULL] AS extra,
  len([record FOR record IN body IF len(record) > len(header)]) AS long_records,
  len(missing) + len(doubled) + long_records = 0 AS readable
FROM counted
