SELECT
    bucket_name,
    split_part(object_key, '/', 2) AS source,
    split_part(object_key, '/', 3) AS file,
    bucket_name || '/raw/' || source || '/' || file AS path,
    count(*) AS files,
    round_even(sum(size_bytes) * 10 / 1024, 0) / 10 AS size_kb,
    max(last_modified) AS landed_at
FROM listed_objects
WHERE is_data AND regexp_matches(object_key, '^raw/(rds|ec2|url)/[^/]+/')
GROUP BY 1, 2, 3
