-- The ten categories with the best mean review score.
-- A review counts once per item of its order and per row of that order.
WITH translations AS (
    SELECT product_category_name, product_category_name_english AS categoria, count(*) AS copies
    FROM category_translation
    GROUP BY ALL
),
listed AS (
    SELECT product_id, categoria, sum(copies) AS listings
    FROM products JOIN translations USING (product_category_name)
    GROUP BY ALL
),
bought AS (
    SELECT order_id, categoria, sum(listings) AS units
    FROM order_items JOIN listed USING (product_id)
    GROUP BY ALL
),
placed AS (
    SELECT order_id, count(*) AS order_rows FROM orders GROUP BY order_id
),
reviewed AS (
    SELECT order_id, count(*) AS reviews, count(review_score) AS scores, sum(review_score) AS points
    FROM order_reviews
    GROUP BY order_id
),
categories AS (
    SELECT
        categoria,
        CAST(sum(points * units * order_rows) AS DECIMAL(19, 0)) AS points,
        sum(scores * units * order_rows) AS scores,
        sum(reviews * units * order_rows) AS total_reviews
    FROM reviewed JOIN placed USING (order_id) JOIN bought USING (order_id)
    GROUP BY categoria
)
SELECT
    categoria,
    CAST(round(try_divide(points, scores), 2) AS DOUBLE) AS calificacion_promedio,
    total_reviews
FROM categories
ORDER BY calificacion_promedio DESC NULLS LAST, categoria NULLS FIRST
LIMIT 10;
