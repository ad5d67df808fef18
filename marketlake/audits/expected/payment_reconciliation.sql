SELECT
    order_id, due / 100 AS amount_due, paid / 100 AS amount_paid,
    (coalesce(paid, 0) - coalesce(due, 0)) / 100 AS difference,
    CASE WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'
        WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM (
    SELECT order_id, sum(coalesce(price_cents, 0) + coalesce(freight_cents, 0)) AS due
    FROM trusted_items GROUP BY order_id)
FULL JOIN (
    SELECT order_id, sum(coalesce(paid_cents, 0)) AS paid FROM trusted_payments GROUP BY order_id
) USING (order_id)
WHERE due IS DISTINCT FROM paid
