-- The ten categories that sold the most units.
-- Each table is counted per key first, so repeated keys multiply counts instead of rows.
WITH sold AS (
    SELECT product_id, count(*) AS units FROM order_items GROUP BY product_id
),
listed AS (
    SELECT product_id, product_category_name, count(*) AS listings FROM products GROUP BY ALL
),
sold_by_name AS (
    SELECT product_category_name, sum(units * listings) AS units
    FROM sold JOIN listed USING (product_id)
    GROUP BY product_category_name
)
SELECT product_category_name_english AS categoria, sum(units) AS total_ventas
FROM sold_by_name JOIN category_translation USING (product_category_name)
GROUP BY categoria
ORDER BY total_ventas DESC, categoria NULLS FIRST
LIMIT 10;
