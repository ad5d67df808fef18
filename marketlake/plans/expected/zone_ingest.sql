SELECT 'rds' AS source, 'orders' AS file, count(*) AS row_count FROM market_orders
UNION ALL SELECT 'rds', 'customers', count(*) FROM customers
UNION ALL SELECT 'rds', 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'rds', 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'ec2', 'products', count(*) FROM products
UNION ALL SELECT 'ec2', 'sellers', count(*) FROM sellers
UNION ALL SELECT 'ec2', 'order_items', count(*) FROM order_items
UNION ALL SELECT 'ec2', 'geolocation', count(*) FROM geolocation
UNION ALL SELECT unnest(['ec2', 'url']), 'category_translation', count(*) FROM category_translation
UNION ALL SELECT 'url', table_name, sum(json_array_length(content, 'features'))::BIGINT
    FROM source_files WHERE table_name = 'state_boundaries' GROUP BY table_name
