SELECT
    order_id, customer_state, is_delivered, purchased_at, delivered_at, delivery_days,
    coalesce(units, 0) AS units, price_total, freight_total,
    coalesce(payments, 0) AS payments, paid_total,
    coalesce(reviews, 0) AS reviews, avg_review_score
FROM single_orders
LEFT JOIN (
    SELECT order_id, count(*) AS units, sum(price_cents) / 100 AS price_total,
        sum(freight_cents) / 100 AS freight_total
    FROM trusted_items GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS payments, sum(paid_cents) / 100 AS paid_total
    FROM trusted_payments GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS reviews,
        sum(review_score) / count(review_score) AS avg_review_score
    FROM trusted_reviews GROUP BY order_id
) USING (order_id)
