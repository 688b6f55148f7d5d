SELECT * EXCLUDE (response_id, item_no, error)
FROM ad_snapshot_extract
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY api_received_at, campaign_id ORDER BY response_id, item_no) = 1
