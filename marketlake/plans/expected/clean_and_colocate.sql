WITH sizes AS (
    SELECT 'orders' AS table_name, order_id, count(*) AS size FROM trusted_orders GROUP BY ALL
    UNION ALL SELECT 'order_items', order_id, count(*) FROM trusted_items GROUP BY ALL
    UNION ALL SELECT 'order_payments', order_id, count(*) FROM trusted_payments GROUP BY ALL
    UNION ALL SELECT 'order_reviews', order_id, count(*) FROM trusted_reviews GROUP BY ALL
),
copies AS (SELECT order_id, size AS order_rows FROM sizes WHERE table_name = 'orders')
SELECT
    table_name,
    coalesce(sum(size), 0)::BIGINT AS row_count,
    count(order_id) AS distinct_orders,
    coalesce(max(size), 0) AS largest_order,
    coalesce(sum(size * order_rows), 0)::BIGINT AS joined_rows,
    largest_order <= ceil(row_count / 32) AS bucketed
FROM (SELECT unnest(['orders', 'order_items', 'order_payments', 'order_reviews']) AS table_name)
LEFT JOIN sizes USING (table_name)
LEFT JOIN copies USING (order_id)
GROUP BY table_name
