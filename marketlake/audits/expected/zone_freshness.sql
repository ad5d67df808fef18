SELECT
    bucket_name,
    coalesce(strftime(
        first(last_modified ORDER BY object_key) FILTER (starts_with(object_key, 'refined/')),
        '%Y-%m-%d %H:%M UTC'), 'N/A') AS first_listed,
    date_trunc('minute',
        max(last_modified) FILTER (starts_with(object_key, 'refined/') AND is_data)) AS last_updated
FROM listed_objects
GROUP BY bucket_name
