SELECT seller_id, count(DISTINCT order_id) AS total_orders
FROM trusted_items WHERE trim(seller_id, ' ') <> '' GROUP BY seller_id HAVING total_orders >= 50
