SELECT order_id, count(*) AS units, sum(price_cents) / 100 AS price_total
FROM trusted_items GROUP BY order_id ORDER BY price_total DESC NULLS LAST, order_id LIMIT 20
