SELECT customer_state, customer_city, count(*) AS accounts
FROM trusted_customers
GROUP BY ALL
ORDER BY customer_state NULLS FIRST, accounts DESC, customer_city NULLS FIRST
