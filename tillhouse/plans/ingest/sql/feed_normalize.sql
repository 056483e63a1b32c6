SELECT record_id, row_hash, {{record_columns}}, delivered_at AS extracted_at
FROM ({{cleaned_feed}})
