SELECT * REPLACE (views - lag(views, 1, 0) OVER polls AS views,
                  clicks - lag(clicks, 1, 0) OVER polls AS clicks,
                  (spent - lag(spent, 1, 0) OVER polls)::DECIMAL(18, 2) AS spent,
                  baskets - lag(baskets, 1, 0) OVER polls AS baskets,
                  orders - lag(orders, 1, 0) OVER polls AS orders,
                  (revenue - lag(revenue, 1, 0) OVER polls)::DECIMAL(18, 2) AS revenue)
FROM first_ad_snapshots
WINDOW polls AS (PARTITION BY day, campaign_id ORDER BY api_received_at)
