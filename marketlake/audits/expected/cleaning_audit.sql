SELECT *, rows_before - rows_after AS rows_dropped
FROM (VALUES
    ('orders', (SELECT count(*) FROM market_orders), (SELECT count(*) FROM trusted_orders)),
    ('customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM trusted_customers)),
    ('order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM trusted_items)),
    ('order_payments',
        (SELECT count(*) FROM order_payments), (SELECT count(*) FROM trusted_payments)),
    ('order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM trusted_reviews)),
    ('products', (SELECT count(*) FROM products), (SELECT count(*) FROM trusted_products)),
    ('sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM trusted_sellers)),
    ('geolocation', (SELECT count(*) FROM geolocation), (SELECT count(*) FROM trusted_geolocation)),
    ('category_translation',
        (SELECT count(*) FROM category_translation), (SELECT count(*) FROM trusted_translation))
) AS counts (table_name, rows_before, rows_after)
