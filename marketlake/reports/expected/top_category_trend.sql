WITH leaders AS (
    SELECT list(category ORDER BY total DESC, category)[:5] AS names
    FROM (SELECT category, sum(total_orders) AS total FROM monthly_orders GROUP BY category)
    WHERE category IS NOT NULL
),
months AS (
    SELECT year_month, names, map(list(category), list(total_orders::DOUBLE)) AS counts
    FROM monthly_orders JOIN leaders ON list_contains(names, category)
    GROUP BY year_month, names
),
series AS (
    SELECT *, [coalesce(counts[name], 0) FOR name IN names] AS tops FROM months
)
SELECT
    year_month,
    names[1] AS name_1, names[2] AS name_2, names[3] AS name_3, names[4] AS name_4,
    names[5] AS name_5,
    tops[1] AS top_1, tops[2] AS top_2, tops[3] AS top_3, tops[4] AS top_4, tops[5] AS top_5
FROM series
