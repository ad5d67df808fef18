WITH sales AS (
    SELECT seller_id, count(*) AS units, count(DISTINCT order_id) AS total_orders,
        coalesce(sum(price_cents), 0) / 100 AS revenue
    FROM delivered_sales WHERE trim(seller_id, ' ') <> '' GROUP BY seller_id
),
ratings AS (
    SELECT seller_id, count(review_score) AS reviews,
        count(*) FILTER (review_score <= 2) AS negative_reviews,
        sum(review_score) / count(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM delivered_sales)
    LEFT JOIN trusted_reviews USING (order_id)
    GROUP BY seller_id
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM sales JOIN ratings USING (seller_id)
