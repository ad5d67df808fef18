SELECT order_id, seller_id,
    CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS ship_by
FROM trusted_items
