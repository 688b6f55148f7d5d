-- The last good item of each SKU, phrase and day.
SELECT * EXCLUDE (fetched_at, response_id, item_no, error)
FROM search_readings
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY sku, keyword, day ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
