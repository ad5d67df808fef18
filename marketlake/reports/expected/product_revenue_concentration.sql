SELECT
    product_id,
    total / 100 AS revenue,
    row_number() OVER w AS "position",
    sum(total) OVER w / sum(total) OVER () AS running_share
FROM (SELECT product_id, sum(price_cents) AS total FROM delivered_sales GROUP BY product_id)
WHERE total > 0
WINDOW w AS (ORDER BY total DESC, product_id)
