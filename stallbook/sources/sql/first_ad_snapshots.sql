-- The first good snapshot of each ledger key.
SELECT day, api_received_at, views, clicks, campaign_id, spent, baskets, orders, revenue
FROM ad_readings
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY api_received_at, campaign_id ORDER BY fetched_at, response_id, item_no) = 1
