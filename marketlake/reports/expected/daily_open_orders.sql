WITH spans AS (
    SELECT customer_state, purchased_at::DATE AS first_day, delivered_at::DATE AS last_day
    FROM single_orders WHERE delivery_days >= 0
),
calendar AS (
    SELECT customer_state,
        unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM spans GROUP BY customer_state
)
SELECT
    calendar.customer_state,
    calendar_date,
    count(*) FILTER (first_day = calendar_date) AS placed_orders,
    count(*) FILTER (last_day = calendar_date) AS delivered_orders,
    count(*) FILTER (last_day > calendar_date) AS open_orders
FROM calendar
LEFT JOIN spans ON spans.customer_state IS NOT DISTINCT FROM calendar.customer_state
    AND calendar_date BETWEEN first_day AND last_day
GROUP BY 1, 2
