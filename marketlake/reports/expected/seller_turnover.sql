SELECT seller_id, sum(price_cents) / 100 AS price_total, sum(freight_cents) / 100 AS freight_total
FROM trusted_items WHERE trim(seller_id, ' ') <> '' GROUP BY seller_id
