SELECT payment_installments, sum(paid_cents) / (100 * count(paid_cents)) AS avg_value
FROM trusted_payments GROUP BY payment_installments
