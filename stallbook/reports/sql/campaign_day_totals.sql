WITH sums AS (
    SELECT day, campaign_id, count(*) AS polls,
           count(*) FILTER (views < 0 OR clicks < 0 OR spent < 0 OR baskets < 0 OR orders < 0 OR revenue < 0)
               AS corrections,
           coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(spent), 0)::DECIMAL(28, 2) AS spent, coalesce(sum(baskets), 0)::BIGINT AS baskets,
           coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM ad_ledger
    GROUP BY day, campaign_id
)
SELECT *,
       CASE WHEN views > 0 THEN clicks / views END AS click_rate,
       CASE WHEN clicks > 0 THEN spent::DOUBLE / clicks END AS cost_per_click,
       CASE WHEN orders > 0 THEN spent::DOUBLE / orders END AS cost_per_order,
       CASE WHEN revenue > 0 THEN spent::DOUBLE / revenue::DOUBLE END AS cost_share
FROM sums
