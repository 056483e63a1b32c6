invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax_5_percent,
total, txn_date, txn_time, payment, cogs, gross_margin_percentage, gross_income, rating
