SELECT * EXCLUDE (is_object) FROM deliveries WHERE is_object
