FROM monthly_orders ORDER BY year_month, total_orders DESC, category NULLS FIRST
