SELECT
    seller_id, seller_city, seller_state,
    sum(price_cents) / 100 AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    round((10000 * sum(review_score) // count(review_score))::BIGINT * 0.0001, 3)::DOUBLE
        AS avg_review_score
FROM trusted_items
JOIN trusted_orders USING (order_id)
JOIN trusted_reviews USING (order_id)
JOIN trusted_sellers USING (seller_id)
WHERE order_status = 'delivered'
GROUP BY seller_id, seller_city, seller_state
HAVING total_orders >= 50
ORDER BY total_revenue DESC NULLS LAST, seller_id, seller_city NULLS FIRST, seller_state NULLS FIRST
LIMIT 20
