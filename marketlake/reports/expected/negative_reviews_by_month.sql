SELECT strftime(review_answer_timestamp, '%Y-%m') AS year_month, count(*) AS reviews,
    count(*) FILTER (review_score <= 2) AS negative_reviews
FROM trusted_reviews GROUP BY year_month
