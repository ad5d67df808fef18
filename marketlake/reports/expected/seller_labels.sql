SELECT DISTINCT seller_id, left(seller_id, 12) AS label FROM trusted_sellers
