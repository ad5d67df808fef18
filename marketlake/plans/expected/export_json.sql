FROM trusted_reviews
