SELECT
    order_id,
    date_diff('day', order_purchase_timestamp, order_estimated_delivery_date)::INT AS promised_days,
    date_diff('day', order_estimated_delivery_date, order_delivered_customer_date)::INT AS days_late
FROM trusted_orders
