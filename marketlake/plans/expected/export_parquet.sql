SELECT * EXCLUDE (paid_cents) FROM trusted_payments
