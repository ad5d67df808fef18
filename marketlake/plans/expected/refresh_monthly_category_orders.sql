WITH recounted AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, category,
        count(DISTINCT order_id) AS orders_after
    FROM ({merge_order_updates}) JOIN categorised_items USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT year_month, category, coalesce(max(total_orders), 0) AS orders_before,
    coalesce(max(orders_after), 0) AS total_orders
FROM (FROM monthly_orders UNION ALL BY NAME FROM recounted)
GROUP BY year_month, category
