SELECT review_id, review_answer_timestamp::DATE AS answer_date, review_score::DOUBLE AS score,
    review_score::VARCHAR AS score_label
FROM trusted_reviews
