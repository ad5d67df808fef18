WITH written AS (
    SELECT 'orders' AS table_name, column_name, text
    FROM market_orders
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_(timestamp|at|date)$')))
    WHERE trim(order_id, ' ') <> '' AND trim(customer_id, ' ') <> ''
    UNION ALL
    SELECT 'order_reviews', column_name, text
    FROM order_reviews
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_(timestamp|date)$')))
    WHERE trim(order_id, ' ') <> '' AND trim(review_id, ' ') <> ''
),
judged AS (
    SELECT *,
        try_strptime(regexp_replace(replace(trim(text, ' '), 'T', ' '), '(\.\d{6})\d+$', '\1'),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d', '%Y-%m', '%Y']) AS parsed,
        CASE
            WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing'
            WHEN parsed IS NULL THEN 'unparsable'
            WHEN regexp_full_match(text, '[\d-]{10} [\d:]{8}(\.\d{1,6})?') THEN 'strict'
            ELSE 'loose' END AS kind
    FROM written
)
SELECT
    table_name, column_name,
    count(*) FILTER (kind = 'missing') AS missing_values,
    count(*) FILTER (kind = 'strict') AS strict_values,
    count(*) FILTER (kind = 'loose') AS loose_values,
    count(*) FILTER (kind = 'unparsable') AS unparsable_values,
    min(parsed) AS earliest,
    max(parsed) AS latest
FROM judged
GROUP BY table_name, column_name
