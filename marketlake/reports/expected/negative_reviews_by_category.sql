SELECT
    category,
    count(*) AS total_reviews,
    count(*) FILTER (review_score <= 2) AS negative_reviews,
    round((100000 * negative_reviews // total_reviews) * 0.001, 2)::DOUBLE AS negative_rate_pct
FROM trusted_reviews JOIN categorised_items USING (order_id)
GROUP BY category
HAVING total_reviews >= 30
ORDER BY negative_rate_pct DESC, category NULLS FIRST
LIMIT 15
