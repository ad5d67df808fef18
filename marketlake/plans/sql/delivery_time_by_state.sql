-- The ten customer states that wait longest, in whole 24-hour periods cut towards zero.
WITH accounts AS (
    SELECT customer_id, customer_state, count(*) AS copies FROM customers GROUP BY ALL
),
waits AS (
    SELECT
        customer_id,
        (unix_micros(order_delivered_customer_date) - unix_micros(order_purchase_timestamp))
            DIV 86400000000 AS days
    FROM orders
)
SELECT
    customer_state AS estado,
    CAST(round(CAST(sum(days * copies) AS DECIMAL(19, 0)) / sum(copies), 1) AS DOUBLE)
        AS dias_promedio_entrega,
    sum(copies) AS total_ordenes
FROM waits JOIN accounts USING (customer_id)
WHERE days IS NOT NULL
GROUP BY customer_state
ORDER BY dias_promedio_entrega DESC, estado NULLS FIRST
LIMIT 10;
