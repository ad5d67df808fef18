SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month FROM trusted_orders
