SELECT sales_key, row_hash, branch_code, txn_date, total, n / ceil(n / 100) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY branch_code) AS n FROM ({{branch_facts}}))
QUALIFY row_number() OVER (PARTITION BY branch_code ORDER BY row_hash) <= ceil(n / 100)
