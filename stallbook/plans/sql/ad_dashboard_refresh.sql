SELECT day, campaign_id, count(*) AS polls, count(*) FILTER (is_new) AS new_polls,
       sum(views)::BIGINT AS views, sum(clicks)::BIGINT AS clicks, sum(spent)::DECIMAL(28, 2) AS spent,
       sum(baskets)::BIGINT AS baskets, sum(orders)::BIGINT AS orders, sum(revenue)::DECIMAL(28, 2) AS revenue,
       (sum(spent) FILTER (is_new))::DECIMAL(28, 2) AS spent_added,
       CASE WHEN sum(revenue) > 0 THEN sum(spent)::DOUBLE / sum(revenue)::DOUBLE END AS cost_share
FROM (SELECT *, false AS is_new FROM ad_ledger UNION ALL SELECT *, true FROM new_ad_increments)
GROUP BY day, campaign_id
HAVING new_polls > 0
