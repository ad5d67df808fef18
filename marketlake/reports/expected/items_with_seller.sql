SELECT seller_id, order_id, price, seller_city, seller_state, count(*) AS copies
FROM (SELECT *, row_number() OVER () AS line FROM trusted_items)
JOIN trusted_sellers USING (seller_id)
GROUP BY 1, 2, 3, 4, 5, line
