WITH features AS (
    SELECT unnest((content -> 'features')::JSON[]) AS feature
    FROM source_files WHERE table_name = 'state_boundaries'
),
polygons AS (
    SELECT row_number() OVER () AS polygon, *
    FROM (
        SELECT feature ->> '$.properties.code' AS code, unnest((
            CASE feature ->> '$.geometry.type'
                WHEN 'Polygon' THEN json_array(feature -> '$.geometry.coordinates')
                ELSE feature -> '$.geometry.coordinates' END)::DOUBLE[][][][]) AS rings
        FROM features)
),
edges AS (
    SELECT code, polygon, ring, unnest(corners[:-2]) AS a, unnest(corners[2:]) AS b
    FROM (
        SELECT code, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS corners
        FROM polygons)
),
kept AS (FROM trusted_geolocation WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180),
enclosing_rings AS (
    SELECT lat, lng, code, polygon, ring
    FROM (SELECT DISTINCT lat, lng FROM kept)
    JOIN edges ON lat >= least(a[2], b[2]) AND lat < greatest(a[2], b[2])
    WHERE lng < a[1] + (lat - a[2]) * (b[1] - a[1]) / nullif(b[2] - a[2], 0)
    GROUP BY ALL HAVING count(*) % 2 = 1
),
located AS (
    SELECT lat, lng, min(code) AS located_state
    FROM (SELECT lat, lng, code, polygon FROM enclosing_rings GROUP BY ALL HAVING max(ring) = 1)
    GROUP BY lat, lng
)
SELECT state AS stated_state, located_state, count(*) AS points
FROM kept LEFT JOIN located USING (lat, lng)
GROUP BY ALL
