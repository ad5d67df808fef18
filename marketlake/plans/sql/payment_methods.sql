-- How often each payment method is used, with its mean and total value, exact to the cent.
WITH methods AS (
    SELECT
        payment_type,
        count(*) AS payments,
        count(payment_value) AS paid_values,
        sum(try_cast(payment_value AS DECIMAL(18, 2))) AS paid
    FROM order_payments
    GROUP BY payment_type
)
SELECT
    payment_type AS metodo_pago,
    payments AS total_transacciones,
    CAST(round(try_divide(CAST(paid AS DECIMAL(21, 2)), paid_values), 2) AS DOUBLE)
        AS valor_promedio,
    CAST(paid AS DOUBLE) AS valor_total
FROM methods
ORDER BY total_transacciones DESC, metodo_pago NULLS FIRST;
