-- Each ledger row with the sums of its campaign's day up to it.
SELECT here.day, here.api_received_at, here.campaign_id,
       coalesce(sum(upto.views), 0)::BIGINT AS views, coalesce(sum(upto.clicks), 0)::BIGINT AS clicks,
       coalesce(sum(upto.spent), 0) AS spent, coalesce(sum(upto.baskets), 0)::BIGINT AS baskets,
       coalesce(sum(upto.orders), 0)::BIGINT AS orders, coalesce(sum(upto.revenue), 0) AS revenue
FROM ad_ledger AS here JOIN ad_ledger AS upto USING (day, campaign_id)
WHERE upto.api_received_at <= here.api_received_at
GROUP BY ALL
