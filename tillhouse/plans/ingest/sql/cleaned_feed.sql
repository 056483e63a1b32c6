WITH cells AS (FROM till_feed) FROM ({{cleaned_cells}})
