txn_date, txn_time, unit_price, quantity, tax_5_percent, total, cogs, gross_income, rating, payment,
customer_type, gender
