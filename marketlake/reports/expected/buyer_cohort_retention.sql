WITH active AS (
    SELECT customer_unique_id AS buyer, date_trunc('month', order_purchase_timestamp) AS bought,
        min(bought) OVER (PARTITION BY buyer) AS cohort
    FROM trusted_orders JOIN trusted_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND trim(customer_unique_id, ' ') <> ''
),
sizes AS (SELECT cohort, count(DISTINCT buyer) AS cohort_size FROM active GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, bought)::INT AS months_since,
    count(DISTINCT buyer) AS buyers, cohort_size, buyers / cohort_size AS retention
FROM active JOIN sizes USING (cohort)
GROUP BY cohort, bought, cohort_size
