SELECT product_id, count(*) AS units, (sum(count(*)) OVER ())::BIGINT AS total_units
FROM trusted_items
GROUP BY product_id
QUALIFY units * 5000 >= total_units
