WITH calendar AS (
    SELECT DISTINCT category, strftime(unnest(generate_series(
        (SELECT min(year_month) || '-01' FROM monthly_orders)::DATE,
        (SELECT max(year_month) || '-01' FROM monthly_orders)::DATE,
        INTERVAL 1 MONTH)), '%Y-%m') AS year_month
    FROM (SELECT DISTINCT category FROM monthly_orders)
),
series AS (
    SELECT category, year_month, coalesce(max(total_orders), 0) AS total_orders
    FROM (FROM calendar UNION ALL BY NAME FROM monthly_orders)
    GROUP BY ALL
)
SELECT
    *,
    (total_orders - lag(total_orders) OVER w) / nullif(lag(total_orders) OVER w, 0) AS month_growth,
    (total_orders - lag(total_orders, 12) OVER w) / nullif(lag(total_orders, 12) OVER w, 0)
        AS year_growth,
    (sum(total_orders) OVER w)::BIGINT AS running_orders
FROM series
WINDOW w AS (PARTITION BY category ORDER BY year_month)
