WITH required (table_name, names, keys) AS (
    SELECT 'orders', ['order_id', 'customer_id'], [order_id, customer_id] FROM market_orders
    UNION ALL SELECT 'customers', ['customer_id'], [customer_id] FROM customers
    UNION ALL SELECT 'order_items', ['order_id', 'product_id'], [order_id, product_id]
        FROM order_items
    UNION ALL SELECT 'order_payments', ['order_id'], [order_id] FROM order_payments
    UNION ALL SELECT 'order_reviews', ['review_id', 'order_id'], [review_id, order_id]
        FROM order_reviews
    UNION ALL SELECT 'products', ['product_id'], [product_id] FROM products
    UNION ALL SELECT 'sellers', ['seller_id'], [seller_id] FROM sellers
    UNION ALL SELECT 'geolocation', ['geolocation_zip_code_prefix'], [geolocation_zip_code_prefix]
        FROM geolocation
    UNION ALL SELECT 'category_translation', ['product_category_name'], [product_category_name]
        FROM category_translation
),
rejected AS (
    SELECT *, list_position([coalesce(trim(k, ' '), '') FOR k IN keys], '') AS blank FROM required
)
SELECT table_name, names[blank] AS key_column,
    CASE WHEN keys[blank] IS NULL THEN 'null' WHEN keys[blank] = '' THEN 'empty' ELSE 'spaces' END
        AS reason,
    count(*) AS row_count
FROM rejected
WHERE blank > 0
GROUP BY ALL
