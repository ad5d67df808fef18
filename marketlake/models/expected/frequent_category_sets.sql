WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, category FROM categorised_items WHERE category IS NOT NULL
),
members AS (
    SELECT *, count(DISTINCT order_id) OVER () AS total,
        count(*) OVER (PARTITION BY category) / total AS alone
    FROM baskets
),
occurrences (order_id, names, by_chance, total) AS (
    SELECT order_id, [category], alone, total FROM members
    UNION ALL
    SELECT order_id, list_append(names, category), by_chance * alone, members.total
    FROM occurrences JOIN members USING (order_id)
    WHERE category > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, category) >= greatest(5, members.total / 1000)
)
SELECT array_to_string(names, '|') AS categories, len(names)::INT AS set_size,
    count(*) AS total_orders, count(*) / min(total) AS support, support / min(by_chance) AS lift
FROM occurrences
WHERE len(names) > 1
GROUP BY names
