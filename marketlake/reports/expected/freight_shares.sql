SELECT order_id, product_id, 100 * freight_cents / nullif(price_cents, 0) AS freight_pct
FROM trusted_items
