SELECT * EXCLUDE (response_id, account_id, fetched_at)
FROM price_readings
WHERE response_id IN (SELECT response_id FROM landed_price_pages)
