WITH probes (left_table, right_table, join_key, matches) AS (
    SELECT 'orders', 'customers', customer_id,
        (SELECT count(*) FROM trusted_customers WHERE customer_id = t.customer_id)
    FROM trusted_orders AS t
    UNION ALL SELECT 'order_items', 'orders', order_id,
        (SELECT count(*) FROM trusted_orders WHERE order_id = t.order_id)
    FROM trusted_items AS t
    UNION ALL SELECT 'order_payments', 'orders', order_id,
        (SELECT count(*) FROM trusted_orders WHERE order_id = t.order_id)
    FROM trusted_payments AS t
    UNION ALL SELECT 'order_reviews', 'orders', order_id,
        (SELECT count(*) FROM trusted_orders WHERE order_id = t.order_id)
    FROM trusted_reviews AS t
    UNION ALL SELECT 'order_reviews', 'order_items', order_id,
        (SELECT count(*) FROM trusted_items WHERE order_id = t.order_id)
    FROM trusted_reviews AS t
    UNION ALL SELECT 'order_items', 'products', product_id,
        (SELECT count(*) FROM trusted_products WHERE product_id = t.product_id)
    FROM trusted_items AS t
    UNION ALL SELECT 'order_items', 'sellers', seller_id,
        (SELECT count(*) FROM trusted_sellers WHERE seller_id = t.seller_id)
    FROM trusted_items AS t
    UNION ALL SELECT 'products', 'category_translation', product_category_name,
        (SELECT count(*) FROM trusted_translation
            WHERE product_category_name = t.product_category_name)
    FROM trusted_products AS t
)
SELECT
    left_table, right_table,
    count(*) AS left_rows,
    count(*) FILTER (matches = 0) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows,
    count(DISTINCT join_key) FILTER (matches = 0) AS unmatched_keys,
    sum(matches)::BIGINT AS joined_rows
FROM probes
GROUP BY left_table, right_table
