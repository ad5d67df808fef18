SELECT
    category AS categoria,
    round((1000 * sum(review_score) // count(review_score))::BIGINT * 0.001, 2)::DOUBLE
        AS calificacion_promedio,
    count(*) AS total_reviews
FROM trusted_reviews JOIN trusted_orders USING (order_id) JOIN categorised_items USING (order_id)
GROUP BY category
ORDER BY calificacion_promedio DESC NULLS LAST, categoria NULLS FIRST
LIMIT 10
