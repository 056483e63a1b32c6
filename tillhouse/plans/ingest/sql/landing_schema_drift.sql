SELECT
  file_path,
  len(header) AS header_cells,
  coalesce(array_to_string(missing, ','), '') AS missing_columns,
  coalesce(array_to_string(doubled, ','), '') AS doubled_columns,
  coalesce(array_to_string(extra, '|'), '') AS extra_headers,
  long_records,
  readable
FROM ({{parsed_csv_files}})
