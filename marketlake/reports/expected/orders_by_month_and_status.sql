SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, order_status,
    count(*) AS order_rows
FROM trusted_orders GROUP BY ALL
