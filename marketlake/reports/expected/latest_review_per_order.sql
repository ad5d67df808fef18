SELECT order_id, review_id, review_score, review_answer_timestamp AS answered_at,
    count(*) OVER (PARTITION BY order_id) AS review_rows
FROM trusted_reviews
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_id, review_score DESC NULLS LAST)
