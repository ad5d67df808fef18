SELECT
    order_id,
    date_sub('day', order_purchase_timestamp, order_delivered_carrier_date)::INT AS seller_days,
    date_sub('day', order_delivered_carrier_date, order_delivered_customer_date)::INT
        AS carrier_days
FROM trusted_orders
