WITH RECURSIVE offers AS (
    SELECT DISTINCT seller_id, product_id FROM trusted_items WHERE trim(seller_id, ' ') <> ''
),
links AS (
    SELECT DISTINCT a.seller_id AS here, b.seller_id AS there
    FROM offers AS a JOIN offers AS b USING (product_id)
),
reached (seller_id, origin) AS (
    SELECT seller_id, seller_id FROM offers
    UNION
    SELECT there, origin FROM reached JOIN links ON here = seller_id WHERE origin < there
)
SELECT seller_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY seller_id
