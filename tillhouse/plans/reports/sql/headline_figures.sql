-- The dashboard over a relation `sales`, rounded in whole-number arithmetic.
SELECT
  round(revenue, 2)::DOUBLE AS total_sales,
  sign(revenue) * (((abs(revenue) * 10000)::HUGEINT + 50 * n) // (100 * n)) / 100 AS avg_basket,
  n AS transactions,
  sign(items) * ((200 * abs(items) + counted) // (2 * counted)) / 100 AS avg_quantity,
  sign(points) * (((abs(points) * 10000)::HUGEINT + 50 * rated) // (100 * rated)) / 100
    AS avg_rating
FROM (
  SELECT
    count(*) AS n, sum(amount) AS revenue, sum(quantity) AS items, count(quantity) AS counted,
    sum(try_cast(rating::VARCHAR AS DECIMAL(32, 4))) AS points,
    count(try_cast(rating::VARCHAR AS DECIMAL(32, 4))) AS rated
  FROM sales
)
