SELECT * EXCLUDE (update_id, extracted_at) FROM typed_orders WHERE update_id IS NULL
