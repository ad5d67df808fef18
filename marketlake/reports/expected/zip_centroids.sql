WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY zip_prefix, city) AS city_rows,
        count(*) OVER (PARTITION BY zip_prefix, state) AS state_rows
    FROM trusted_geolocation
),
named AS (
    SELECT zip_prefix, count(*) AS row_count,
        first(city ORDER BY city_rows DESC, city) FILTER (city IS NOT NULL) AS city,
        first(state ORDER BY state_rows DESC, state) FILTER (state IS NOT NULL) AS state
    FROM counted GROUP BY zip_prefix
)
SELECT zip_prefix, row_count, coalesce(points, 0) AS points, lat, lng, city, state
FROM named LEFT JOIN prefix_places USING (zip_prefix)
