SELECT
    lanes.seller_state,
    lanes.customer_state,
    count(*) AS total_orders,
    count(*) FILTER (delivered_at::DATE > estimated_at::DATE) AS late_orders,
    sum(delivery_days) / count(*) AS avg_days,
    list_sort(list(delivery_days))[(9 * count(*) + 9) // 10] AS p90_days
FROM (
    SELECT DISTINCT order_id, seller_state, customer_state
    FROM trusted_orders
    JOIN trusted_customers USING (customer_id)
    JOIN trusted_items USING (order_id)
    JOIN trusted_sellers USING (seller_id)
) AS lanes
JOIN single_orders USING (order_id)
WHERE delivery_days >= 0 AND estimated_at IS NOT NULL
GROUP BY 1, 2
