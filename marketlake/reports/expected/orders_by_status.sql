SELECT order_status, count(*) AS order_rows, count(order_delivered_customer_date) AS with_delivery
FROM trusted_orders GROUP BY order_status
