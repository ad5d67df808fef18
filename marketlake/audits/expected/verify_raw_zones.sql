SELECT
    zones.bucket_name,
    zone,
    count(object_key) AS files,
    coalesce(sum(size_bytes), 0) / 1024 AS size_kb,
    count(*) FILTER (is_data) AS data_files,
    CASE WHEN files = 0 THEN 'empty' WHEN data_files = 0 THEN 'no_data' ELSE 'ok' END AS status
FROM (SELECT DISTINCT bucket_name, unnest(['rds', 'ec2', 'url']) AS zone FROM lake_objects) AS zones
LEFT JOIN listed_objects ON listed_objects.bucket_name = zones.bucket_name
    AND regexp_extract(object_key, '^raw/([^/]*)/', 1) = zone
GROUP BY 1, 2
