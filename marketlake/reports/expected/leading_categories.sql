SELECT category, sum(total_orders)::BIGINT AS total_orders
FROM monthly_orders WHERE category IS NOT NULL GROUP BY category ORDER BY 2 DESC, 1 LIMIT 5
