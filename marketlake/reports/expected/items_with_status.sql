SELECT order_id, product_id, seller_id, price, order_status, count(*) AS copies
FROM (SELECT *, row_number() OVER () AS line FROM trusted_items)
JOIN trusted_orders USING (order_id)
GROUP BY 1, 2, 3, 4, 5, line
