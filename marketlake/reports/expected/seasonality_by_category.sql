SELECT
    month(order_purchase_timestamp)::INT AS month,
    category,
    count(DISTINCT order_id) AS total_orders,
    total_orders / sum(total_orders) OVER (PARTITION BY category) AS share,
    total_orders = max(total_orders) OVER (PARTITION BY category) AS is_peak
FROM trusted_orders JOIN categorised_items USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
