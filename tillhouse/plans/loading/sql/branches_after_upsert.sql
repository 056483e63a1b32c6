-- The dimension without its keys, whose order among the new rows is free.
WITH {{staged_load}} SELECT * EXCLUDE (branch_key) FROM branches_after
