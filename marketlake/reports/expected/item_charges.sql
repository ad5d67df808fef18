SELECT order_id, order_item_id AS "position",
    (coalesce(price_cents, 0) + coalesce(freight_cents, 0)) / 100 AS charge
FROM trusted_items
