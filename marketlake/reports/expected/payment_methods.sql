SELECT
    payment_type AS metodo_pago,
    count(*) AS total_transacciones,
    round((10 * sum(paid_cents) // count(paid_cents))::BIGINT * 0.001, 2)::DOUBLE AS valor_promedio,
    sum(paid_cents) / 100 AS valor_total
FROM trusted_payments
GROUP BY payment_type
ORDER BY total_transacciones DESC, metodo_pago NULLS FIRST
