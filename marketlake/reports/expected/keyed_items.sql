SELECT * EXCLUDE (price_cents, freight_cents) FROM trusted_items
