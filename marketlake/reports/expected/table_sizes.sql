SELECT 'orders' AS table_name, count(*) AS row_count FROM trusted_orders
UNION ALL SELECT 'customers', count(*) FROM trusted_customers
UNION ALL SELECT 'order_items', count(*) FROM trusted_items
UNION ALL SELECT 'order_payments', count(*) FROM trusted_payments
UNION ALL SELECT 'order_reviews', count(*) FROM trusted_reviews
UNION ALL SELECT 'products', count(*) FROM trusted_products
UNION ALL SELECT 'sellers', count(*) FROM trusted_sellers
UNION ALL SELECT 'geolocation', count(*) FROM trusted_geolocation
UNION ALL SELECT 'category_translation', count(*) FROM trusted_translation
