SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month, days AS calendar_days,
    (micros // 86400000000)::INT AS elapsed_days, delivery_bucket
FROM bucketed_orders
