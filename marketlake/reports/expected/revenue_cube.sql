SELECT
    grouping(purchase_year, customer_state, category)::INT AS level,
    purchase_year, customer_state, category,
    count(*) AS units,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(price_cents), 0) / 100 AS revenue
FROM (SELECT *, year(order_purchase_timestamp)::INT AS purchase_year FROM trusted_orders)
JOIN trusted_customers USING (customer_id)
JOIN categorised_items USING (order_id)
WHERE order_status = 'delivered'
GROUP BY CUBE (purchase_year, customer_state, category)
HAVING units > 0
