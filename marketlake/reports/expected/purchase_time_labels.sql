SELECT
    order_id,
    strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
    strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M UTC') AS displayed,
    strftime(order_purchase_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS iso
FROM trusted_orders
