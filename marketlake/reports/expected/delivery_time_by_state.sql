SELECT
    customer_state AS estado,
    round((100 * sum(micros // 86400000000) // count(*))::BIGINT * 0.01, 1)::DOUBLE
        AS dias_promedio_entrega,
    count(*) AS total_ordenes
FROM timed_orders JOIN trusted_customers USING (customer_id)
WHERE micros IS NOT NULL
GROUP BY customer_state
ORDER BY dias_promedio_entrega DESC, estado NULLS FIRST
LIMIT 10
