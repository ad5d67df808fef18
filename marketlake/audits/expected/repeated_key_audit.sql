WITH identified (table_name, identity, whole) AS (
    SELECT 'orders', json_array(order_id), to_json(t) FROM market_orders AS t
        WHERE trim(order_id, ' ') <> '' AND trim(customer_id, ' ') <> ''
    UNION ALL SELECT 'customers', json_array(customer_id), to_json(t) FROM trusted_customers AS t
    UNION ALL SELECT 'order_items', json_array(order_id, order_item_id), to_json(t)
        FROM trusted_items AS t
    UNION ALL SELECT 'order_payments', json_array(order_id, payment_sequential), to_json(t)
        FROM trusted_payments AS t
    UNION ALL SELECT 'order_reviews', json_array(review_id, order_id), to_json(t)
        FROM order_reviews AS t WHERE trim(order_id, ' ') <> '' AND trim(review_id, ' ') <> ''
    UNION ALL SELECT 'products', json_array(product_id), to_json(t) FROM trusted_products AS t
    UNION ALL SELECT 'sellers', json_array(seller_id), to_json(t) FROM trusted_sellers AS t
    UNION ALL SELECT 'category_translation', json_array(product_category_name), to_json(t)
        FROM trusted_translation AS t
)
SELECT
    table_name,
    sum(copies)::BIGINT AS row_count,
    sum(variants)::BIGINT AS distinct_rows,
    count(*) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    max(copies) AS max_rows_per_key
FROM (
    SELECT table_name, count(*) AS copies, count(DISTINCT whole) AS variants
    FROM identified GROUP BY table_name, identity)
GROUP BY table_name
