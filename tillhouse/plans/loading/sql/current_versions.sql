SELECT branch_code, branch_key, city FROM ({{current_branches}})
