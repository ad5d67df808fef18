SELECT customer_id, order_id, order_status, customer_state, count(*) AS copies
FROM (SELECT *, row_number() OVER () AS line FROM trusted_orders)
JOIN trusted_customers USING (customer_id)
GROUP BY 1, 2, 3, 4, line
