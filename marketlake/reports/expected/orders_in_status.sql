FROM trusted_orders WHERE order_status = 'delivered'
