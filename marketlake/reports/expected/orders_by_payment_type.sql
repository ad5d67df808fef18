SELECT payment_type, count(DISTINCT order_id) AS total_orders, count(*) AS payments
FROM trusted_payments GROUP BY payment_type
