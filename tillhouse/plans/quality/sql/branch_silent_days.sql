WITH active AS (SELECT DISTINCT branch_code, txn_date AS day FROM ({{branch_facts}})),
calendar AS (
  SELECT
    branch_code,
    unnest(generate_series(opened, (SELECT max(day) FROM active), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT branch_code, min(day) AS opened FROM active GROUP BY ALL)
),
silent AS (
  SELECT *, day - (row_number() OVER (PARTITION BY branch_code ORDER BY day))::INTEGER AS stretch
  FROM calendar ANTI JOIN active USING (branch_code, day)
)
SELECT
  branch_code,
  min(day) AS first_day,
  max(day) AS last_day,
  count(*) AS silent_days,
  max(day) = (SELECT max(day) FROM active) AS ongoing
FROM silent
GROUP BY branch_code, stretch
HAVING count(*) >= 7
