SELECT order_id, payment_type, payment_value, order_status, count(*) AS copies
FROM (SELECT *, row_number() OVER () AS line FROM trusted_payments)
JOIN trusted_orders USING (order_id)
GROUP BY 1, 2, 3, 4, line
