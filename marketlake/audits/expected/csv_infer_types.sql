WITH fields AS (
    SELECT table_name, unnest(names) AS column_name, unnest(record) AS field
    FROM (
        SELECT table_name, names, unnest(list_append(records, [])) AS record
        FROM csv_files WHERE NOT collides)
),
kinds AS (
    SELECT *, CASE
        WHEN regexp_full_match(field, '-?\d{1,18}') THEN 'integer'
        WHEN regexp_full_match(field, '-?\d+\.\d+') THEN 'decimal'
        WHEN strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = field
            THEN 'timestamp'
        WHEN field <> '' THEN 'other' END AS kind
    FROM fields WHERE column_name IS NOT NULL
)
SELECT
    table_name, column_name,
    count(*) FILTER (kind = 'integer') AS integer_values,
    count(*) FILTER (kind = 'decimal') AS decimal_values,
    count(*) FILTER (kind = 'timestamp') AS timestamp_values,
    count(*) FILTER (kind = 'other') AS other_values,
    CASE
        WHEN bool_and(kind = 'integer') AND count(try_cast(field AS INT)) = count(kind) THEN 'int'
        WHEN bool_and(kind = 'integer') THEN 'bigint'
        WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'double'
        WHEN bool_and(kind = 'timestamp') THEN 'timestamp'
        ELSE 'string' END AS data_type
FROM kinds
GROUP BY table_name, column_name
