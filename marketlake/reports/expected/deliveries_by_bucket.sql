SELECT delivery_bucket, count(*) AS order_rows FROM bucketed_orders WHERE days >= 0 GROUP BY 1
