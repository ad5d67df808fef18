WITH leaders AS (
    SELECT category FROM monthly_orders WHERE category IS NOT NULL
    GROUP BY category ORDER BY sum(total_orders) DESC, category LIMIT 5
),
months AS (SELECT DISTINCT year_month FROM monthly_orders JOIN leaders USING (category))
SELECT
    year_month,
    (row_number() OVER (PARTITION BY year_month ORDER BY category))::INT AS "position",
    category AS column_name,
    coalesce(total_orders, 0)::DOUBLE AS total_orders
FROM (FROM months, leaders) LEFT JOIN monthly_orders USING (year_month, category)
