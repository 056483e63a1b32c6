SELECT ifnull(payment, 'Unknown') AS payment_method, sum(amount)::DOUBLE AS total_sales
FROM ({{exact_facts}})
GROUP BY ALL
