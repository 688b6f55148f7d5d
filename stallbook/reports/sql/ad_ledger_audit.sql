SELECT api_received_at, campaign_id, stored.day,
       stored.views - polled.views AS views_excess, stored.clicks - polled.clicks AS clicks_excess,
       (stored.spent - polled.spent)::DECIMAL(28, 2) AS spent_excess,
       stored.baskets - polled.baskets AS baskets_excess, stored.orders - polled.orders AS orders_excess,
       (stored.revenue - polled.revenue)::DECIMAL(28, 2) AS revenue_excess,
       views_excess = 0 AND clicks_excess = 0 AND spent_excess = 0
       AND baskets_excess = 0 AND orders_excess = 0 AND revenue_excess = 0 AS balanced
FROM ledger_running_totals AS stored JOIN first_ad_snapshots AS polled USING (api_received_at, campaign_id)
