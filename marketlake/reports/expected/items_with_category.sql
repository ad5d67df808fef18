SELECT order_id, product_id, price, product_category_name_english AS category, count(*) AS copies
FROM (SELECT *, row_number() OVER () AS line FROM trusted_items)
JOIN trusted_products USING (product_id)
JOIN trusted_translation USING (product_category_name)
GROUP BY 1, 2, 3, 4, line
