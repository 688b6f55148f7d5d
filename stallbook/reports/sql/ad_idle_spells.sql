WITH polls AS (
    SELECT campaign_id, api_received_at, views,
           max(if(views = 0, NULL, api_received_at)) OVER (PARTITION BY campaign_id ORDER BY api_received_at)
               AS preceded_at,
           min(if(views = 0, NULL, api_received_at)) OVER (PARTITION BY campaign_id ORDER BY api_received_at DESC)
               AS resumed_at
    FROM ad_ledger
)
SELECT campaign_id, min(api_received_at) AS first_idle_at, max(api_received_at) AS last_idle_at,
       count(*) AS idle_polls, preceded_at, resumed_at
FROM polls
WHERE views = 0
GROUP BY campaign_id, preceded_at, resumed_at
