SELECT
  row_number() OVER (ORDER BY value DESC, branch_code, invoice_id) AS place,
  branch_code, invoice_id, value::DOUBLE AS invoice_value, line_count, first_date
FROM ({{invoice_values}})
WHERE value IS NOT NULL
QUALIFY place <= 100
