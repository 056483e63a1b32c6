SELECT
  column_name,
  CASE found.kind
    WHEN 'VARCHAR' THEN 'string'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    ELSE lower(found.kind)
  END AS data_type,
  found.nulls + if(found.kind = 'DOUBLE', found.not_finite, 0) AS null_count,
  (SELECT count(*) FROM bronze_sales_raw) AS row_count,
  count(*) OVER () AS column_count
FROM (
  UNPIVOT (
    SELECT {
      'kind': typeof(max(COLUMNS(*))),
      'nulls': count(*) - count(COLUMNS(*)),
      'not_finite': count(nullif(COLUMNS(*)::VARCHAR IN ('nan', '-nan', 'inf', '-inf'), false))
    }
    FROM bronze_sales_raw
  ) ON COLUMNS(*) INTO NAME column_name VALUE found
)
