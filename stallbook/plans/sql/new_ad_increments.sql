-- What a load appends to the ledger.
SELECT day, api_received_at,
       (polled.views - coalesce(lag(polled.views) OVER polls, stored.views, 0))::BIGINT AS views,
       (polled.clicks - coalesce(lag(polled.clicks) OVER polls, stored.clicks, 0))::BIGINT AS clicks,
       campaign_id,
       (polled.spent - coalesce(lag(polled.spent) OVER polls, stored.spent, 0))::DECIMAL(18, 2) AS spent,
       (polled.baskets - coalesce(lag(polled.baskets) OVER polls, stored.baskets, 0))::BIGINT AS baskets,
       (polled.orders - coalesce(lag(polled.orders) OVER polls, stored.orders, 0))::BIGINT AS orders,
       (polled.revenue - coalesce(lag(polled.revenue) OVER polls, stored.revenue, 0))::DECIMAL(18, 2) AS revenue
FROM first_ad_snapshots AS polled
ANTI JOIN ad_ledger USING (api_received_at, campaign_id)
LEFT JOIN campaign_day_totals AS stored USING (day, campaign_id)
WINDOW polls AS (PARTITION BY day, campaign_id ORDER BY api_received_at)
