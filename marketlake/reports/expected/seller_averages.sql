SELECT
    seller_id,
    round((100 * count(*) // count(DISTINCT order_id)) * 0.01, 1)::DOUBLE AS units_per_order,
    round((10 * sum(price_cents) // count(price_cents))::BIGINT * 0.001, 2)::DOUBLE AS avg_price
FROM trusted_items WHERE trim(seller_id, ' ') <> '' GROUP BY seller_id
