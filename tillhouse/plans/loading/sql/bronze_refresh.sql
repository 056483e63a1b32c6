WITH records AS ({{cleaned_feed}}), sound AS ({{sound_records}})
SELECT row_hash, {{record_columns}}, delivered_at AS extracted_at
FROM sound
WHERE delivered_at = (SELECT max(delivered_at) FROM sound)
UNION ALL BY NAME
FROM bronze_sales_raw WHERE NOT EXISTS (FROM sound)
