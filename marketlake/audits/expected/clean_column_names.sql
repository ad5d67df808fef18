SELECT *, count(*) OVER (PARTITION BY file_name, clean_name) > 1 AS collides
FROM (
    SELECT file_name, generate_subscripts(names, 1)::INT AS "position",
        unnest(lines[1]) AS raw_name, unnest(names) AS clean_name
    FROM csv_files)
