SELECT file_path, row_hash, {{record_columns}} FROM ({{cleaned_landing}})
