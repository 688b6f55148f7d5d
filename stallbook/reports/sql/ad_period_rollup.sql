WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
           unnest([day, date_trunc('week', day)::DATE, date_trunc('month', day)::DATE,
                   (SELECT min(day) FROM ad_ledger)]) AS period_start
    FROM campaign_day_totals
)
SELECT grain, period_start, count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT campaign_id) FILTER (period_spent > 0) AS spending_campaigns,
       sum(views)::BIGINT AS views, sum(clicks)::BIGINT AS clicks, sum(spent)::DECIMAL(28, 2) AS spent,
       sum(baskets)::BIGINT AS baskets, sum(orders)::BIGINT AS orders, sum(revenue)::DECIMAL(28, 2) AS revenue,
       CASE WHEN sum(revenue) > 0 THEN sum(spent)::DOUBLE / sum(revenue)::DOUBLE END AS cost_share
FROM (SELECT *, sum(spent) OVER (PARTITION BY grain, period_start, campaign_id) AS period_spent FROM periods)
GROUP BY grain, period_start
