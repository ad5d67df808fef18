SELECT zone, count(object_key) AS files, coalesce(sum(size_bytes), 0) / 1024 AS size_kb
FROM (SELECT unnest(['rds', 'ec2', 'url']) AS zone)
LEFT JOIN listed_objects ON is_data AND regexp_extract(object_key, '^raw/([^/]*)/', 1) = zone
GROUP BY zone
