SELECT zones.bucket_name, zone, if(count(object_key) = 0, 'empty', 'no_data') AS status
FROM (SELECT DISTINCT bucket_name, unnest(['rds', 'ec2', 'url']) AS zone FROM lake_objects) AS zones
LEFT JOIN listed_objects ON listed_objects.bucket_name = zones.bucket_name
    AND regexp_extract(object_key, '^raw/([^/]*)/', 1) = zone
GROUP BY 1, 2
HAVING count(*) FILTER (is_data) = 0
