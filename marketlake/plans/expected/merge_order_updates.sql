FROM trusted_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC, update_id DESC) = 1
UNION ALL BY NAME
FROM trusted_orders WHERE order_id NOT IN (SELECT order_id FROM trusted_updates)
