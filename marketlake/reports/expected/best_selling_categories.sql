SELECT category AS categoria, count(*) AS total_ventas
FROM categorised_items
GROUP BY category
ORDER BY total_ventas DESC, categoria NULLS FIRST
LIMIT 10
