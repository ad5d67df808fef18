SELECT
    delivery_bucket,
    count(*) AS total_orders,
    round((10000 * sum(review_score) // count(review_score))::BIGINT * 0.0001, 3)::DOUBLE
        AS avg_review_score,
    min(days) AS min_days,
    max(days) AS max_days
FROM bucketed_orders JOIN trusted_reviews USING (order_id)
WHERE days >= 0
GROUP BY delivery_bucket
ORDER BY min_days
