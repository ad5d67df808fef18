WITH trips AS (
    SELECT days, freight_cents,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)))
            AS km
    FROM trusted_items
    JOIN timed_orders USING (order_id)
    JOIN trusted_customers USING (customer_id)
    JOIN trusted_sellers USING (seller_id)
    JOIN prefix_places AS a ON a.zip_prefix = seller_zip_code_prefix
    JOIN prefix_places AS b ON b.zip_prefix = customer_zip_code_prefix
    WHERE days >= 0
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS units, favg(km) AS avg_km,
    sum(days) / count(*) AS avg_days,
    sum(freight_cents) / (100 * count(freight_cents)) AS avg_freight
FROM trips
GROUP BY band_km
