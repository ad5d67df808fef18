SELECT customer_state, count(*) AS total_orders,
    sum(ticket) / (100 * count(*)) AS mean_ticket, median(ticket::DOUBLE) / 100 AS median_ticket
FROM (
    SELECT DISTINCT order_id, customer_state
    FROM trusted_orders JOIN trusted_customers USING (customer_id)
    WHERE order_status = 'delivered'
)
JOIN (SELECT order_id, sum(paid_cents) AS ticket FROM trusted_payments GROUP BY 1) USING (order_id)
WHERE ticket IS NOT NULL
GROUP BY customer_state
