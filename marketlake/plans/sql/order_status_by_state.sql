-- Order rows per customer state and status: where orders stall or are cancelled.
WITH accounts AS (
    SELECT customer_id, customer_state, count(*) AS copies FROM customers GROUP BY ALL
)
SELECT customer_state, order_status, sum(copies) AS order_rows
FROM orders JOIN accounts USING (customer_id)
GROUP BY customer_state, order_status;
