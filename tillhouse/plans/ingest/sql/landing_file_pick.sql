SELECT
  split_part(file_path, '/', 1) AS folder,
  count(*) AS file_count,
  count(*) FILTER (file_path LIKE '%.csv') AS csv_count,
  first(file_path ORDER BY strlen(file_text) DESC, file_path) FILTER (file_path LIKE '%.csv')
    AS chosen_path,
  max(strlen(file_text)) FILTER (file_path LIKE '%.csv') AS chosen_bytes
FROM landing_files
GROUP BY ALL
