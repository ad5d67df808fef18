FROM monthly_orders
WHERE category IN (
    SELECT category FROM monthly_orders WHERE category IS NOT NULL
    GROUP BY category ORDER BY sum(total_orders) DESC, category LIMIT 5)
