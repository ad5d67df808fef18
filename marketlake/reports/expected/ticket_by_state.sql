SELECT
    customer_state,
    round((10 * sum(paid_cents) // count(paid_cents))::BIGINT * 0.001, 2)::DOUBLE AS avg_ticket,
    count(DISTINCT order_id) AS total_orders
FROM trusted_orders
JOIN trusted_customers USING (customer_id)
JOIN trusted_payments USING (order_id)
WHERE order_status = 'delivered'
GROUP BY customer_state
ORDER BY avg_ticket DESC NULLS LAST, customer_state NULLS FIRST
LIMIT 10
