WITH sales AS (
    SELECT seller_id, coalesce(sum(price_cents), 0) / 100 AS revenue,
        count(DISTINCT order_id) AS total_orders
    FROM delivered_sales WHERE trim(seller_id, ' ') <> '' GROUP BY seller_id
),
ratings AS (
    SELECT seller_id,
        round((10000 * sum(review_score) // count(review_score))::BIGINT * 0.0001, 3)::DOUBLE
            AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM delivered_sales)
    JOIN trusted_reviews USING (order_id)
    GROUP BY seller_id
),
candidates AS (
    FROM sales JOIN ratings USING (seller_id)
    WHERE total_orders >= 50 AND avg_review_score IS NOT NULL
)
FROM candidates AS own
WHERE NOT EXISTS (
    FROM candidates AS rival
    WHERE rival.revenue >= own.revenue AND rival.avg_review_score >= own.avg_review_score
        AND (rival.revenue > own.revenue OR rival.avg_review_score > own.avg_review_score))
