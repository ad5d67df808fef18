SELECT order_id, days AS delivery_days FROM timed_orders WHERE days >= 0
