-- DuckDB definitions that the statements in the `expected` folders share. Times are naive UTC.
WITH typed_orders AS (
    SELECT
        order_id, customer_id, order_status,
        try_cast(
            regexp_replace(regexp_replace(
                regexp_extract(
                    trim(COLUMNS('^order_.*_(timestamp|at|date)$'), ' '),
                    '^\d{4}(-\d\d(-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?)?)?$'),
                '^\d{4}$', '\0-01'), '^\d{4}-\d\d$', '\0-01')
            AS TIMESTAMP),
        update_id,
        make_timestamp(epoch_us(extracted_at)) AS extracted_at
    FROM (FROM market_orders UNION ALL BY NAME FROM order_updates)
),
trusted_orders AS (
    SELECT * EXCLUDE (update_id, extracted_at) FROM typed_orders
    WHERE update_id IS NULL AND trim(order_id, ' ') <> '' AND trim(customer_id, ' ') <> ''
),
trusted_updates AS (
    FROM typed_orders
    WHERE update_id IS NOT NULL AND trim(order_id, ' ') <> '' AND trim(customer_id, ' ') <> ''
),
trusted_reviews AS (
    SELECT
        review_id, order_id, review_score, review_comment_title, review_comment_message,
        try_cast(
            regexp_replace(regexp_replace(
                regexp_extract(
                    trim(COLUMNS('^review_.*_(timestamp|date)$'), ' '),
                    '^\d{4}(-\d\d(-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?)?)?$'),
                '^\d{4}$', '\0-01'), '^\d{4}-\d\d$', '\0-01')
            AS TIMESTAMP)
    FROM order_reviews
    WHERE trim(review_id, ' ') <> '' AND trim(order_id, ' ') <> ''
),
trusted_items AS (
    SELECT
        *,
        (price::DECIMAL(18, 2) * 100)::BIGINT AS price_cents,
        (freight_value::DECIMAL(18, 2) * 100)::BIGINT AS freight_cents
    FROM order_items
    WHERE trim(order_id, ' ') <> '' AND trim(product_id, ' ') <> ''
),
trusted_payments AS (
    SELECT *, (payment_value::DECIMAL(18, 2) * 100)::BIGINT AS paid_cents
    FROM order_payments
    WHERE trim(order_id, ' ') <> ''
),
trusted_customers AS (FROM customers WHERE trim(customer_id, ' ') <> ''),
trusted_products AS (FROM products WHERE trim(product_id, ' ') <> ''),
trusted_sellers AS (FROM sellers WHERE trim(seller_id, ' ') <> ''),
trusted_translation AS (FROM category_translation WHERE trim(product_category_name, ' ') <> ''),
trusted_geolocation AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat,
        geolocation_lng AS lng, geolocation_city AS city, geolocation_state AS state
    FROM geolocation
    WHERE trim(geolocation_zip_code_prefix, ' ') <> ''
),
categorised_items AS (
    SELECT trusted_items.*, product_category_name_english AS category
    FROM trusted_items
    JOIN trusted_products USING (product_id)
    JOIN trusted_translation USING (product_category_name)
),
timed_orders AS (
    SELECT
        *,
        date_diff('day', order_purchase_timestamp, order_delivered_customer_date)::INT AS days,
        epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS micros
    FROM trusted_orders
),
bucketed_orders AS (
    SELECT *, CASE
        WHEN days > 30 THEN '30+ days' WHEN days > 14 THEN '15-30 days'
        WHEN days > 7 THEN '8-14 days' WHEN days > 3 THEN '4-7 days'
        WHEN days >= 0 THEN '0-3 days' END AS delivery_bucket
    FROM timed_orders
),
single_orders AS (
    SELECT
        order_id,
        min(customer_state) AS customer_state,
        coalesce(bool_or(order_status = 'delivered'), false) AS is_delivered,
        min(order_purchase_timestamp) AS purchased_at,
        min(order_delivered_customer_date) AS delivered_at,
        min(order_estimated_delivery_date) AS estimated_at,
        date_diff('day', purchased_at, delivered_at)::INT AS delivery_days
    FROM trusted_orders LEFT JOIN trusted_customers USING (customer_id)
    GROUP BY order_id
),
monthly_orders AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, category,
        count(DISTINCT order_id) AS total_orders
    FROM trusted_orders JOIN categorised_items USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
),
delivered_sales AS (
    FROM trusted_items
    WHERE order_id IN (SELECT order_id FROM trusted_orders WHERE order_status = 'delivered')
),
prefix_places AS (
    SELECT zip_prefix, count(*) AS points,
        (quantile_disc(lat, 0.5) - quantile_disc(-lat, 0.5)) / 2 AS lat,
        (quantile_disc(lng, 0.5) - quantile_disc(-lng, 0.5)) / 2 AS lng
    FROM (
        SELECT DISTINCT zip_prefix, lat, lng FROM trusted_geolocation
        WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
    )
    GROUP BY zip_prefix
),
listed_objects AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(last_modified)) AS last_modified),
        size_bytes > 0 AND NOT regexp_matches(object_key, '(^|/)[_.]|/$') AS is_data
    FROM lake_objects
),
csv_files AS (
    SELECT
        file_name, table_name, strlen(content) AS size_bytes,
        [
            [
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
            ]
            FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
        ] AS lines,
        [replace(lower(trim(name, E' \t')), ' ', '_') FOR name IN lines[1]] AS names,
        list_unique(names) < len(names) AS collides,
        lines[2:] AS records
    FROM source_files
    WHERE file_name LIKE '%.csv'
)
