WITH counters AS (
    SELECT * FROM first_ad_snapshots ANTI JOIN ad_ledger USING (api_received_at, campaign_id)
    UNION ALL BY NAME
    SELECT * FROM ledger_running_totals
), repaired AS (
    SELECT * REPLACE (views - lag(views, 1, 0) OVER polls AS views,
                      clicks - lag(clicks, 1, 0) OVER polls AS clicks,
                      (spent - lag(spent, 1, 0) OVER polls)::DECIMAL(18, 2) AS spent,
                      baskets - lag(baskets, 1, 0) OVER polls AS baskets,
                      orders - lag(orders, 1, 0) OVER polls AS orders,
                      (revenue - lag(revenue, 1, 0) OVER polls)::DECIMAL(18, 2) AS revenue)
    FROM counters
    WINDOW polls AS (PARTITION BY day, campaign_id ORDER BY api_received_at)
), labelled AS (
    SELECT r.*,
           CASE WHEN s.day IS NULL AND r.api_received_at < totals.last_received_at THEN 'inserted'
                WHEN s.day IS NULL THEN 'appended'
                WHEN r.views <> coalesce(s.views, 0) OR r.clicks <> coalesce(s.clicks, 0)
                  OR r.spent <> coalesce(s.spent, 0) OR r.baskets <> coalesce(s.baskets, 0)
                  OR r.orders <> coalesce(s.orders, 0) OR r.revenue <> coalesce(s.revenue, 0) THEN 'corrected'
           END AS action
    FROM repaired AS r
    LEFT JOIN database_ledger_totals AS totals USING (day, campaign_id)
    LEFT JOIN ad_ledger AS s ON s.api_received_at = r.api_received_at AND s.campaign_id = r.campaign_id
)
SELECT * FROM labelled WHERE action IS NOT NULL
