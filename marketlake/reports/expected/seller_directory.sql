FROM trusted_sellers
