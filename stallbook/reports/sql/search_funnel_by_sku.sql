WITH weeks AS (
    SELECT sku, keyword, date_trunc('week', day)::DATE AS week_start, rank, frequency,
           coalesce(clicks, 0) AS clicks, coalesce(baskets, 0) AS baskets, coalesce(orders, 0) AS orders,
           isfinite(rank) AND rank > 0 AND frequency > 0 AS weighs
    FROM search_history
), phrases AS (
    SELECT *, sum(orders) OVER phrase AS phrase_orders, sum(clicks) OVER phrase AS phrase_clicks
    FROM weeks
    WINDOW phrase AS (PARTITION BY sku, week_start, keyword)
)
SELECT sku, week_start, count(DISTINCT keyword) AS phrases,
       sum(clicks)::BIGINT AS clicks, sum(baskets)::BIGINT AS baskets, sum(orders)::BIGINT AS orders,
       CASE WHEN sum(clicks) > 0 THEN sum(baskets) / sum(clicks) END AS basket_rate,
       CASE WHEN sum(baskets) > 0 THEN sum(orders) / sum(baskets) END AS order_rate,
       sum(rank * frequency) FILTER (weighs) / sum(frequency) FILTER (weighs) AS weighted_rank,
       first(keyword ORDER BY phrase_orders DESC, phrase_clicks DESC, keyword) AS best_keyword
FROM phrases
GROUP BY sku, week_start
