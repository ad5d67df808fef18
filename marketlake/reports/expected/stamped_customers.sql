FROM trusted_customers
