SELECT order_id, review_id, review_score, order_status, count(*) AS copies
FROM (SELECT *, row_number() OVER () AS line FROM trusted_reviews)
JOIN trusted_orders USING (order_id)
GROUP BY 1, 2, 3, 4, line
