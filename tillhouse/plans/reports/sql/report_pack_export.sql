FROM (
  SELECT 'rating_by_product_line', count(*), sum(avg_rating)::DOUBLE
  FROM ({{rating_by_product_line}})
  UNION ALL SELECT 'customer_type_spend', count(*), sum(avg_transaction_value)::DOUBLE
  FROM ({{customer_type_spend}})
  UNION ALL SELECT 'kpi_dashboard', count(*), sum(total_sales)::DOUBLE
  FROM ({{kpi_dashboard}})
  UNION ALL SELECT 'sales_per_branch', count(*), sum(invoice_count)::DOUBLE
  FROM ({{sales_per_branch}})
  UNION ALL SELECT 'sales_by_payment', count(*), sum(total_sales)::DOUBLE
  FROM ({{sales_by_payment}})
  UNION ALL SELECT 'running_revenue_daily', count(*), sum(running_revenue)::DOUBLE
  FROM ({{running_revenue_daily}})
  UNION ALL SELECT 'monthly_branch_product', count(*), sum(product_rank_in_branch_month)::DOUBLE
  FROM ({{monthly_revenue_in_listed_order}})
  UNION ALL SELECT 'month_over_month', count(*), sum(prev_month_revenue)::DOUBLE
  FROM ({{month_over_month}})
  UNION ALL SELECT 'top_product_lines', count(*), sum(branch_revenue_pct)::DOUBLE
  FROM ({{top_product_lines}})
) AS totals(report_name, row_count, control_total)
