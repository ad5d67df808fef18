SELECT
    customer_state AS estado,
    round((10 * sum(paid_cents) // count(paid_cents))::BIGINT * 0.001, 2)::DOUBLE
        AS ticket_promedio,
    count(DISTINCT order_id) AS total_ordenes
FROM trusted_orders
JOIN trusted_customers USING (customer_id)
JOIN trusted_payments USING (order_id)
GROUP BY customer_state
ORDER BY ticket_promedio DESC NULLS LAST, estado NULLS FIRST
LIMIT 10
