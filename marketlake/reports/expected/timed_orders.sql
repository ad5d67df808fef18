SELECT order_id, order_purchase_timestamp, order_delivered_customer_date
FROM timed_orders WHERE days IS NOT NULL
