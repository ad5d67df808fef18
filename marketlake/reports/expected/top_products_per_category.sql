SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, product_id))::INT
        AS "position",
    product_id,
    count(*) AS units,
    coalesce(sum(price_cents), 0) / 100 AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS unit_share
FROM categorised_items
GROUP BY category, product_id
QUALIFY "position" <= 10
