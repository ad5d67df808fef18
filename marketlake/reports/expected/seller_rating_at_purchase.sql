WITH sales AS (
    SELECT DISTINCT order_id, seller_id FROM trusted_items WHERE trim(seller_id, ' ') <> ''
),
answers AS (
    SELECT seller_id AS rated, review_score, review_answer_timestamp AS answered_at
    FROM sales JOIN trusted_reviews USING (order_id)
)
SELECT
    order_id, seller_id, purchased_at,
    count(review_score) AS prior_reviews,
    sum(review_score) / prior_reviews AS prior_score,
    count(review_score) FILTER (answered_at >= purchased_at - INTERVAL 90 DAY) AS recent_reviews,
    sum(review_score) FILTER (answered_at >= purchased_at - INTERVAL 90 DAY) / recent_reviews
        AS recent_score
FROM sales
JOIN single_orders USING (order_id)
LEFT JOIN answers ON rated = seller_id AND answered_at < purchased_at
WHERE purchased_at IS NOT NULL
GROUP BY order_id, seller_id, purchased_at
