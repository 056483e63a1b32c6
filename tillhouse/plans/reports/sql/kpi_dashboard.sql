WITH sales AS ({{exact_facts}}) FROM ({{headline_figures}})
