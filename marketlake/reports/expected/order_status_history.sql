WITH versions AS (
    SELECT order_id, extracted_at, order_status FROM trusted_updates
    QUALIFY row_number() OVER (PARTITION BY order_id, extracted_at ORDER BY update_id DESC) = 1
),
starts AS (
    SELECT * FROM versions
    WINDOW earlier AS (PARTITION BY order_id ORDER BY extracted_at)
    QUALIFY row_number() OVER earlier = 1
        OR order_status IS DISTINCT FROM lag(order_status) OVER earlier
)
SELECT order_id, (row_number() OVER w)::INT AS period_no, order_status, extracted_at AS valid_from,
    lead(extracted_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
