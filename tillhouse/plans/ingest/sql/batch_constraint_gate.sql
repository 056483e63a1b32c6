WITH records AS ({{cleaned_feed}}) FROM ({{batch_faults}})
