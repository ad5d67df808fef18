SELECT product_id, min(price) AS min_price, max(price) AS max_price
FROM trusted_items GROUP BY product_id
