SELECT count(*) AS pairs, nullif(corr(days, review_score), 'NaN'::DOUBLE) AS pearson_r
FROM timed_orders JOIN trusted_reviews USING (order_id)
WHERE days >= 0 AND review_score IS NOT NULL
