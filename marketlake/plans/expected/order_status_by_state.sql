SELECT customer_state, order_status, count(*) AS order_rows
FROM trusted_orders JOIN trusted_customers USING (customer_id)
GROUP BY ALL
