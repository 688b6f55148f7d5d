SELECT * EXCLUDE (run_id, fetched_at) FROM ad_readings
