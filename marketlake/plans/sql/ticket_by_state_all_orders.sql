-- The ten customer states with the highest mean payment, over orders of any status.
-- `links` is the number of order-customer rows that each payment of an order would join.
WITH accounts AS (
    SELECT customer_id, customer_state, count(*) AS copies FROM customers GROUP BY ALL
),
placed AS (
    SELECT order_id, customer_state, sum(copies) AS links
    FROM orders JOIN accounts USING (customer_id)
    GROUP BY ALL
),
paid AS (
    SELECT
        order_id,
        sum(CAST(try_cast(payment_value AS DECIMAL(18, 2)) * 100 AS BIGINT)) AS cents,
        count(payment_value) AS payments
    FROM order_payments
    GROUP BY order_id
),
states AS (
    SELECT
        customer_state,
        CAST(sum(cents * links) AS DECIMAL(19, 0)) AS cents,
        sum(payments * links) AS payments,
        count(*) AS paid_orders
    FROM placed JOIN paid USING (order_id)
    GROUP BY customer_state
)
SELECT
    customer_state AS estado,
    CAST(round(try_divide(cents, payments * 100), 2) AS DOUBLE) AS ticket_promedio,
    paid_orders AS total_ordenes
FROM states
ORDER BY ticket_promedio DESC NULLS LAST, estado NULLS FIRST
LIMIT 10;
