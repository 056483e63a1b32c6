WITH sales AS (FROM ({{named_facts}}) WHERE is_current = 1) FROM ({{best_three_lines}})
